import datetime as dt
import math

from pyspark.sql import functions as F

from tickforge.operators import dataset, indicators
from tests.helpers import approx, bars, column


def test_return_and_gaps_use_previous_close(spark):
    df = indicators.price_return_features(bars(spark, [100.0, 110.0], opens=[99.0, 105.0]))
    rows = df.orderBy("date").collect()
    assert rows[0]["return_cc"] is None and rows[0]["overnight_gap"] is None
    assert approx(rows[1]["return_cc"], 0.1) and approx(rows[1]["overnight_gap"], 0.05)


def test_flat_bar_has_no_close_position(spark):
    df = indicators.price_return_features(bars(spark, [10.0]))
    assert df.first()["close_position"] is None


def test_weekday_monday_is_zero(spark):
    df = indicators.price_return_features(bars(spark, [1.0], start=dt.date(2024, 1, 1)))
    assert df.first()["day_of_week"] == 0


def test_parkinson_is_mean_of_roots(spark):
    logs = [0.02 if i % 2 == 0 else 0.04 for i in range(10)]
    highs = [100.0 * math.exp(x) for x in logs]
    df = indicators.volatility_features(bars(spark, [100.0] * 10, highs=highs,
                                             lows=[100.0] * 10))
    assert round(column(df, "parkinson_vol")[9], 6) == 0.018017


def test_rsi_edges(spark):
    up = column(indicators.rsi_feature(bars(spark, [float(i) for i in range(1, 15)])), "rsi")
    down = column(indicators.rsi_feature(bars(spark, [float(i) for i in range(14, 0, -1)])),
                  "rsi")
    flat = column(indicators.rsi_feature(bars(spark, [5.0] * 14)), "rsi")
    assert up[12] is None and up[13] == 100.0
    assert down[13] == 0.0
    assert flat[13] is None


def test_label_next_return(spark):
    df = indicators.next_day_label(bars(spark, [100.0, 101.0, 101.1, 99.0]))
    assert column(df, "target") == [1, 0, 0, 0]


def _clean_bars(spark, n):
    closes = [100.0 + (i % 7) - (i % 3) * 0.5 for i in range(n)]
    return bars(spark, closes, highs=[c + 1 for c in closes], lows=[c - 1 for c in closes],
                opens=[c - 0.25 for c in closes], start=dt.date(2023, 1, 2))


def test_first_complete_row_is_55th(spark):
    table = dataset.feature_table(_clean_bars(spark, 60))
    start = dt.date(2023, 1, 2)
    days = sorted((r["date"] - start).days + 1 for r in table.select("date").collect())
    assert days == list(range(55, 61))


def test_later_bars_never_change_earlier_rows(spark):
    a = dataset.feature_rows(_clean_bars(spark, 80)).filter(F.col("date") < dt.date(2023, 3, 1))
    b = dataset.feature_rows(_clean_bars(spark, 70)).filter(F.col("date") < dt.date(2023, 3, 1))
    cols = [c for c in a.columns if c != "target"]
    assert a.select(cols).exceptAll(b.select(cols)).count() == 0


def test_time_split(spark):
    for n, train in [(7, 5), (10, 8)]:
        df = dataset.time_split(bars(spark, [1.0] * n))
        assert df.filter(F.col("split") == "train").count() == train
        last_train = df.filter(F.col("split") == "train").agg(F.max("date")).first()[0]
        first_test = df.filter(F.col("split") == "test").agg(F.min("date")).first()[0]
        assert last_train < first_test


def test_feature_plan_is_one_exchange_without_python(spark):
    df = dataset.feature_table(_clean_bars(spark, 60).repartition(3))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_lookback_bounds(spark):
    df = bars(spark, [1.0] * 10, start=dt.date(2026, 12, 25))
    got = column(dataset.lookback(df, "2026-12-31", days=3), "date")
    assert got == [dt.date(2026, 12, 29), dt.date(2026, 12, 30), dt.date(2026, 12, 31)]


def test_latest_row_per_symbol(spark):
    df = bars(spark, [1.0, 2.0, 3.0], "A").unionByName(bars(spark, [5.0], "B"))
    got = {r["symbol"]: r["close"] for r in dataset.latest_row(df).collect()}
    assert got == {"A": 3.0, "B": 5.0}


def test_unlabelled_rows_and_whole_history_are_choices(spark):
    df = bars(spark, [100.0 + i % 7 for i in range(70)], highs=[109.0] * 70, lows=[90.0 - i % 3 for i in range(70)])
    every, labelled = dataset.feature_table(df), dataset.feature_table(df, drop_unlabeled=True)
    last = df.agg({"date": "max"}).first()[0]
    assert [r.date for r in every.exceptAll(labelled).collect()] == [last]
    assert dataset.lookback(df, last, None).count() == 70 and dataset.lookback(df, last, 10).count() == 10
