"""Backtests, drift and session gaps against plain loops."""

import datetime as dt
from bisect import bisect_left
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickforge import schemas
from tickforge.operators import backtest, calendar, drift
from tickforge.plans import common, features, research, runlog
from tests.helpers import BAR_SCHEMA


def _replay(runs, bars):
    """The trading rules run by run, with each price looked up when it is needed."""
    closes = defaultdict(list)
    for symbol, date, close in sorted(bars):
        closes[symbol].append((date, close))

    def price(symbol, day):
        known = closes[symbol]
        at = bisect_left(known, (day,))
        return known[at - 1][1] if at else None

    accounts = {}
    for r in sorted(runs, key=lambda r: r.run_time):
        state = accounts.setdefault(r.account_id, {"cash": 100_000.0, "held": {}})
        day, buys, sells = r.run_time.date(), 0, 0
        for t in r.trades or []:
            p = price(t.ticker, day)
            if p is None:
                continue
            if t.ticker in state["held"]:
                qty, entry = state["held"][t.ticker]
                if not (-0.02 < (p - entry) / entry < 0.05) or (t.signal or "HOLD") == "HOLD":
                    state["cash"] += state["held"].pop(t.ticker)[0] * p
                    sells += 1
            elif t.signal == "BUY":
                c = 0.5 if t.confidence is None else t.confidence
                share = 0.1 if c >= 0.7 else 0.07 if c >= 0.65 else 0.05 if c >= 0.6 else 0
                if (n := state["cash"] * share // p) > 0:
                    state["cash"] -= n * p
                    state["held"][t.ticker] = (n, p)
                    buys += 1
        value = state["cash"] + sum(q * price(s, day) for s, (q, _) in state["held"].items())
        yield (r.account_id, r.run_time), (buys, sells, len(state["held"]), state["cash"], value)


def test_replay_equals_a_plain_loop(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    log = runlog.runs(spark, root).dropDuplicates(["account_id", "run_time"]).collect()
    bars = common.clean(spark, root).filter("close IS NOT NULL").select("symbol", "date", "close").collect()
    want = dict(_replay(log, [tuple(b) for b in bars]))
    got = research.replay_backtest(spark, root).collect()
    assert len(got) == len(want) and sum(r.buys for r in got) > 100
    for r in got:
        assert tuple(r)[2:] == pytest.approx(want[r.account_id, r.run_time])


def test_later_runs_never_change_earlier_rows(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    runs, clean = runlog.runs(spark, root), common.clean(spark, root)
    half = F.col("run_time") < F.lit("2026-07-01").cast("timestamp_ntz")
    early = backtest.replay_signals(runs.filter(half), clean).collect()
    rows = backtest.replay_signals(runs, clean).filter(half).collect()
    assert early and sorted(early) == sorted(rows)


def test_runs_without_decisions_or_prices(spark):
    when = lambda d: dt.datetime(2026, 3, d, 9, 30)
    trade = lambda s: (when(2), s, "BUY", "BUY", 0.7)
    runs = spark.createDataFrame([(1, when(2), "1", "1", [], [trade("A"), trade("none")]), (1, when(3), "1", "1", [], None),
                                  (2, when(2), "1", "1", [], [])], schemas.BOT_RUNS)
    clean = spark.createDataFrame([("A", dt.date(2026, 3, d), p, p, p, p, 1) for d, p in [(1, 30.0), (2, 33.0)]],
                                  BAR_SCHEMA)
    got = sorted(tuple(r) for r in backtest.replay_signals(runs, clean).collect())
    assert got == [(1, when(2), 1, 0, 1, 100_000 - 333 * 30, 100_000), (1, when(3), 0, 0, 1, 90_010, 90_010 + 333 * 33),
                   (2, when(2), 0, 0, 0, 100_000, 100_000)]


def _distance(a, b):
    a, b = np.sort(np.round(a, 9)), np.sort(np.round(b, 9))
    v = np.concatenate([a, b])
    return np.abs(np.searchsorted(a, v, "right") / len(a) - np.searchsorted(b, v, "right") / len(b)).max()


def _input_rows(spark, values, month=None):
    rows = [("A", month, *[float(v)] * len(schemas.MODEL_INPUTS)) for v in values]
    columns = ", ".join(f"{c} double" for c in schemas.MODEL_INPUTS)
    return spark.createDataFrame(rows, f"symbol string, month date, {columns}")


@pytest.mark.parametrize("trained,scored,distance", [
    ([1, 2, 3, 3], [3, 1, 2, 3], 0), ([1, 2], [3, 4, 5], 1), ([3], [1, 2], 1), ([-0.0, 1], [0.0, 1], 0),
    ([1, 2, 2, 5, 9, 9], [2, 9, 11], None)])
def test_drift_distance(spark, trained, scored, distance):
    month = dt.date(2026, 1, 1)
    out = drift.feature_drift(_input_rows(spark, trained).drop("month"), _input_rows(spark, scored, month))
    rows = out.collect()
    assert len(rows) == 26 and {(r.train_rows, r.scored_rows) for r in rows} == {(len(trained), len(scored))}
    want = _distance(trained, scored) if distance is None else distance
    assert all(r.distance == pytest.approx(want) for r in rows)


def test_drift_equals_monthly_scoring_runs(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    split = drift.training_rows(common.clean(spark, root)).toPandas()
    got = research.feature_drift(spark, root).toPandas().set_index(["symbol", "month", "feature"])
    month = dt.date(2026, 5, 1)
    live = features.live_features(spark, root, "2026-05-31").filter("date >= '2026-05-01'").toPandas()
    assert len(live) and set(live.symbol) == {s for s, m, _ in got.index if m == month}
    for (symbol, scored) in live.groupby("symbol"):
        trained = split[split.symbol == symbol]
        for c in schemas.MODEL_INPUTS:
            r = got.loc[symbol, month, c]
            assert (r.train_rows, r.scored_rows) == (len(trained), len(scored))
            assert r.distance == pytest.approx(_distance(trained[c].astype(float), scored[c].astype(float)))
            assert r.scored_mean == pytest.approx(scored[c].mean(), abs=1e-12)
            assert r.train_stddev == pytest.approx(trained[c].std(), abs=1e-12)
    first = got.reset_index().groupby("symbol").month.min()
    assert all(first[s] > d for s, d in split.groupby("symbol").date.max().items() if s in first)


def test_missing_sessions(spark):
    day = lambda d: dt.date(2026, 1, d)
    sessions = spark.createDataFrame([(day(d), None) for d in [5, 6, 7, 8, 9, 12, 13]], schemas.INDEX_CLOSES)
    bar = lambda s, d, p: (s, day(d), p, p, p, p, 1)
    clean = spark.createDataFrame([bar("A", 6, 10.0), bar("A", 9, 12.0), bar("A", 10, 1.0), bar("A", 13, None),
                                   bar("B", 5, 1.0), bar("C", 10, 5.0)], BAR_SCHEMA)
    got = sorted(tuple(r) for r in calendar.missing_sessions(clean, sessions).collect())
    assert got == [("A", day(7), day(8), 2, day(9), pytest.approx(20)), ("A", day(12), day(12), 1, day(13), None),
                   ("B", day(6), day(13), 6, None, None)]
