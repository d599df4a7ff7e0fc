"""Partitioned stores survive a stop, and intraday bars don't depend on how prints arrive."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge import schemas
from tickforge.streaming import intraday, quotes

ROWS = T.StructType([T.StructField("day", T.DateType()), T.StructField("n", T.IntegerType())])


def _rows(spark, *rows):
    return spark.createDataFrame([(dt.date(2026, m, d), n) for m, d, n in rows], ROWS)


def _content(store, parts=None):
    return sorted((r.day.month, r.day.day, r.n) for r in store.read(parts).collect())


def _prints(n):
    rng = random.Random(4)
    start = dt.datetime(2026, 12, 30, 14, 0)
    rows = [(i, rng.choice("AB"), rng.choice([None, 0.0, 10.0, 10.5, 11.0, 9.0]), rng.randrange(200), "N", [],
             start + dt.timedelta(seconds=rng.randrange(0, 9000, 60))) for i in range(n)]
    return rows + rows[:20]


def _brute(rows):
    bars = {}
    for i, symbol, price, size, _, _, ts in set((*r[:5], None, r[6]) for r in rows):
        if price:
            bars.setdefault((symbol, ts - dt.timedelta(minutes=ts.minute % 5, seconds=ts.second)), []).append(
                (ts, i, price, size))
    return sorted((*key, min(b)[2], max(x[2] for x in b), min(x[2] for x in b), max(b)[2],
                   sum(x[3] for x in b), len(b)) for key, b in bars.items())


def test_intraday_bars_in_any_order_of_batches(spark, tmp_folder):
    rows = _prints(400)
    want = _brute(rows)
    random.Random(1).shuffle(rows)
    path = tmp_folder + "/bars"
    for part in (rows[:150], rows[100:300], rows[100:300], rows[300:], []):
        intraday.merge_prints(spark, spark.createDataFrame(part, schemas.TRADE_PRINTS), path)
    assert sorted(tuple(r) for r in intraday.read_intraday_bars(spark, path).collect()) == want


def test_stream_resumes_and_closes_at_the_last_quote(spark, data_dir, tmp_folder):
    prints = spark.read.parquet(f"{data_dir}/sf0.001/trade_prints.parquet")
    for part in (0, 1):
        prints.filter(F.pmod("trade_id", F.lit(2)) == part).coalesce(1).write.parquet(f"{tmp_folder}/in/{part}")
        stream = spark.readStream.schema(schemas.TRADE_PRINTS).option("recursiveFileLookup", True).parquet(
            f"{tmp_folder}/in")
        intraday.start_intraday_stream(stream, f"{tmp_folder}/out", f"{tmp_folder}/check",
                                       {"availableNow": True}).awaitTermination()
    got = intraday.read_intraday_bars(spark, f"{tmp_folder}/out")
    want = intraday.intraday_bars(intraday.valid_prints(prints))
    assert got.exceptAll(want).count() == 0 and got.count() == want.count() > 0
    last = {r.symbol: r.close for r in got.groupBy("symbol").agg(F.max_by("close", "bar_start").alias("close")).collect()}
    assert last == {r.symbol: r.price for r in quotes.latest_print_updates(prints).collect()}
