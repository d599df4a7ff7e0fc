"""Replay of logged trading signals against daily closes."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.operators.asof import asof
from tickforge.operators.decisions import (
    DEFAULT_CONFIDENCE, SIZE_TIERS, STOP_LOSS, TAKE_PROFIT,
)
from tickforge.operators.ledger import STARTING_CASH
from tickforge.sources.runlog import RUN_KEY, distinct_runs, flatten_run_log

RESULT = ("account_id long, run_time timestamp_ntz, buys long, sells long, positions long, cash double, "
          "value double")


class Book:
    """One account's cash and positions while its runs are replayed."""

    def __init__(self, cash: float):
        self.cash = cash
        self.held = {}  # symbol: (quantity, entry price)
        self.buys = self.sells = 0

    def decide(self, symbol: str, signal: str, confidence: float, price: float) -> None:
        """Apply the exit rules to a held symbol, else the entry rules; orders fill at once."""
        if symbol in self.held:
            qty, entry = self.held[symbol]
            gain = (price - entry) / entry
            if gain <= STOP_LOSS or gain >= TAKE_PROFIT or signal != "BUY":
                self.cash += qty * price
                self.sells += 1
                del self.held[symbol]
        elif signal == "BUY":
            budget = next((self.cash * share for least, share in SIZE_TIERS if confidence >= least), 0.0)
            shares = budget // price
            if shares > 0:
                self.cash -= shares * price
                self.buys += 1
                self.held[symbol] = (shares, price)

    def close_run(self, prices: dict) -> tuple:
        """Figures after a run; the counts of orders start anew."""
        value = self.cash + sum(qty * prices[s] for s, (qty, _) in self.held.items())
        out = (self.buys, self.sells, len(self.held), self.cash, value)
        self.buys = self.sells = 0
        return out


def replay_signals(runs: DataFrame, clean: DataFrame, starting_cash: float = STARTING_CASH) -> DataFrame:
    """One row per run: orders, cash, positions and value if its signals had been traded.

    A symbol's price is its latest close before the run's date. Every run is followed by a price row
    for each symbol that its account ever decides on, which values the positions. Rows arrive in order
    and each task folds its accounts one after the other, so it holds one account's positions however
    long the log is, and later runs can't change earlier rows.
    """
    decisions = flatten_run_log(runs).select(*RUN_KEY, "pos", F.col("ticker").alias("symbol"), "signal",
                                             F.coalesce("confidence", F.lit(DEFAULT_CONFIDENCE)).alias("confidence"))
    symbols = decisions.select("account_id", "symbol").distinct()
    prices = distinct_runs(runs.select(*RUN_KEY)).join(symbols, "account_id", "left").select(
        *RUN_KEY, F.lit(None).cast("int").alias("pos"), "symbol", F.lit(None).cast("string").alias("signal"),
        F.lit(None).cast("double").alias("confidence"))
    rows = decisions.unionByName(prices).withColumn("date", F.date_sub(F.to_date("run_time"), 1))
    closes = asof(rows.filter("symbol IS NOT NULL"), clean.filter("close IS NOT NULL"), ["close"], by=["symbol"])
    rows = rows.join(closes.select("symbol", "date", "close"), ["symbol", "date"], "left")
    ordered = rows.repartition("account_id").sortWithinPartitions(
        "account_id", "run_time", F.col("pos").asc_nulls_last(), "symbol")

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run = book = None
        prices = {}
        for batch in batches:
            out = []
            for account, time, pos, symbol, signal, confidence, price in zip(
                    *(batch[c] for c in ("account_id", "run_time", "pos", "symbol", "signal", "confidence", "close"))):
                if run != (account, time):
                    if run:
                        out.append((*run, *book.close_run(prices)))
                    if not run or run[0] != account:
                        book = Book(starting_cash)
                    run, prices = (account, time), {}
                if price != price or symbol is None:
                    continue
                if pos == pos:
                    book.decide(symbol, signal, confidence, price)
                else:
                    prices[symbol] = price
            yield pd.DataFrame(out, columns=names)
        if run:
            yield pd.DataFrame([(*run, *book.close_run(prices))], columns=names)

    names = [c.split()[0] for c in RESULT.split(", ")]
    return ordered.mapInPandas(fold, RESULT)
