import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickforge.functions.windows import (
    rolling_mean, rolling_std, series, with_ewm_means, with_row_index)
from tests.helpers import approx


def _series(spark, values, symbol="A"):
    rows = [(symbol, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "symbol string, date int, x double")


def test_rolling_mean_needs_full_window(spark):
    df = _series(spark, [1.0, 2.0, 4.0, None, 5.0])
    out = df.withColumn("m", rolling_mean("x", 3, series())).orderBy("date").collect()
    got = [r["m"] for r in out]
    assert got[0] is None and got[1] is None and got[3] is None and got[4] is None
    assert approx(got[2], 7.0 / 3)


def test_rolling_std_is_sample_deviation(spark):
    df = _series(spark, [1.0, 2.0, 4.0])
    got = [r["s"] for r in df.withColumn("s", rolling_std("x", 3, series()))
           .orderBy("date").collect()]
    assert got[:2] == [None, None]
    assert approx(got[2], 1.527525, 1e-6)


def _ewm(spark, values, span, symbol="A"):
    df = with_row_index(_series(spark, values, symbol))
    return [r["e"] for r in with_ewm_means(df, [("x", span, "e")]).orderBy("date").collect()]


def test_ewm_span3_known_values(spark):
    got = _ewm(spark, [1.0, 2.0, 3.0], 3)
    assert [round(v, 6) for v in got] == [1.0, 1.666667, 2.428571]


def test_ewm_long_constant_series_stays_constant(spark):
    got = _ewm(spark, [7.0] * 10000, 9)
    assert all(abs(v - 7.0) < 1e-9 for v in got)


@pytest.mark.parametrize("span", [9, 12, 26])
def test_ewm_matches_pandas_with_nulls(spark, span):
    rnd = random.Random(span)
    values = [None, None] + [100 + rnd.gauss(0, 5) if rnd.random() > 0.05 else None
                             for _ in range(1500)]
    got = _ewm(spark, values, span)
    want = pd.Series([math.nan if v is None else v for v in values]).ewm(
        span=span, adjust=True).mean().tolist()
    for g, w in zip(got, want):
        if math.isnan(w):
            assert g is None
        else:
            assert abs(g - w) <= 1e-9 * abs(w)


def test_ewm_keys_do_not_mix(spark):
    a = _series(spark, [1.0, 2.0, 3.0], "A")
    b = _series(spark, [100.0, 200.0, 300.0], "B")
    df = with_row_index(a.unionByName(b))
    out = with_ewm_means(df, [("x", 3, "e")]).filter(F.col("symbol") == "A").orderBy("date")
    assert [round(r["e"], 6) for r in out.collect()] == [1.0, 1.666667, 2.428571]


def test_exponential_mean_survives_a_gap_longer_than_a_block(spark):
    values = [1.0, 2.0, 4.0] + [None] * 150 + [8.0, 16.0]
    df = spark.createDataFrame([("A", i, v) for i, v in enumerate(values)], "symbol string, date int, x double")
    out = with_ewm_means(with_row_index(df), [("x", 3, "m")]).orderBy("date").collect()
    num = den = 0.0
    for r in out:
        num, den = num / 2 + (r.x or 0.0), den / 2 + (r.x is not None)
        assert abs(r.m - num / den) < 1e-9


@pytest.mark.parametrize("span", [3, 9, 26])
def test_ewm_carries_through_blocks_with_few_inputs(spark, span):
    values = [None] * 2600
    for i, v in [(0, 5.0), (1, 8.0), (515, 9.0), (519, 1.0), (700, 2.0), (2599, 4.0)]:
        values[i] = v
    got = _ewm(spark, values, span)
    # Weights are kept relative to the latest input, as they fade to nothing over long gaps.
    r, mean, weight = 1 - 2 / (span + 1), None, 0.0
    for v, e in zip(values, got):
        weight *= r
        if v is not None:
            mean = v if mean is None else (mean * weight + v) / (weight + 1)
            weight += 1
        assert e == pytest.approx(mean, rel=1e-12)
