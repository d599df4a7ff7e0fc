import datetime as dt
import os

from pyspark.sql import functions as F

from tickforge import schemas
from tickforge.sources import bars as bar_source
from tickforge.sources import broker
from tickforge.streaming.orders import merge_order_events, read_order_state

UTC = dt.timezone.utc


def _raw(spark, rows):
    return spark.createDataFrame(rows, schemas.DAILY_BARS)


def _t(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


def test_current_version_rules(spark):
    d = dt.date(2024, 1, 2)  # a Tuesday
    rows = [
        ("A", d, 10.0, 11.0, 9.0, 10.0, 100, _t(2)),
        ("A", d, 10.0, 11.0, 9.0, 10.0, 100, _t(2)),           # exact repeat
        ("A", d, 10.0, 12.0, 9.0, 10.5, 90, _t(5)),            # later revision wins
        ("B", d, 10.0, 11.0, 9.0, 10.0, 100, _t(3)),
        ("B", d, 10.0, 11.0, 9.0, 10.2, None, _t(3)),          # tie: greater close wins
        ("C", d, 10.0, 11.0, 9.0, float("nan"), 5, _t(3)),     # NaN becomes NULL, stays
        ("C", d, 10.0, 11.0, 9.0, None, 7, _t(3)),             # tie: NULL closes, volume 7
    ]
    clean = {r["symbol"]: r for r in bar_source.clean_bars(_raw(spark, rows)).collect()}
    assert clean["A"]["close"] == 10.5 and clean["A"]["high"] == 12.0
    assert clean["B"]["close"] == 10.2
    assert clean["C"]["close"] is None and clean["C"]["volume"] == 7


def test_quarantine_reasons(spark):
    tue, sat = dt.date(2024, 1, 2), dt.date(2024, 1, 6)
    rows = [("W", sat, 1.0, 1.0, 1.0, 1.0, 1, _t(7)),
            ("Z", tue, 1.0, 1.0, 1.0, 0.0, 1, _t(3)),
            ("H", tue, 1.0, 1.0, 2.0, 1.5, 1, _t(3)),
            ("N", tue, None, None, None, None, 0, _t(3))]
    clean, quarantined = bar_source.split_current(_raw(spark, rows))
    reasons = {r["symbol"]: r["reason"] for r in quarantined.collect()}
    assert reasons == {"W": "weekend", "Z": "non_positive_price", "H": "high_below_low"}
    assert [r["symbol"] for r in clean.collect()] == ["N"]


def test_csv_bars_match_columns_by_name(spark, tmp_folder):
    path = os.path.join(tmp_folder, "ABC.csv")
    with open(path, "w") as f:
        f.write("Volume,Date,Close,Open,High,Low\n10,2024-01-02,5.5,5,6,4.5\n")
    df = bar_source.read_bars_csv(spark, path).first()
    assert (df["symbol"], df["open"], df["close"], df["volume"]) == ("ABC", 5.0, 5.5, 10)


def test_bars_parquet_round_trip(spark, tmp_folder):
    rows = [("A", dt.date(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 10),
            ("B", dt.date(2024, 1, 2), 3.0, 4.0, 2.5, 3.5, None)]
    df = spark.createDataFrame(rows, "symbol string, date date, open double, high double, "
                                     "low double, close double, volume bigint")
    bar_source.write_bars(df, tmp_folder + "/bars")
    back = spark.read.parquet(tmp_folder + "/bars").select(*schemas.BAR_COLUMNS)
    assert back.exceptAll(df).count() == 0 and back.count() == 2


def _events(spark, rows):
    base = {"account_id": 1, "symbol": "A", "side": "buy", "order_type": "market",
            "time_in_force": "gtc", "qty": "5", "filled_qty": "0", "filled_avg_price": None,
            "limit_price": None, "submitted_at": _t(1)}
    data = []
    for oid, status, upd, rec in rows:
        r = dict(base, order_id=oid, status=status, updated_at=_t(upd), received_at=_t(rec))
        data.append(tuple(r[f] for f in schemas.ORDER_EVENTS.fieldNames()))
    return spark.createDataFrame(data, schemas.ORDER_EVENTS)


def test_order_state_fold(spark):
    ev = _events(spark, [("1", "new", 1, 1), ("1", "filled", 3, 9), ("1", "accepted", 2, 2),
                         ("1", "filled", 3, 9), ("2", "new", 1, 1)])
    st = {r["order_id"]: r for r in broker.order_states(ev).collect()}
    assert st["1"]["status"] == "filled" and not st["1"]["is_open"]
    assert st["1"]["event_count"] == 3 and st["2"]["is_open"]


def test_order_events_are_dealt_out_before_they_are_sorted(spark):
    plan = broker.order_states(_events(spark, [("1", "new", 1, 1)]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]


def test_order_table_merge_is_idempotent(spark, tmp_folder):
    a = _events(spark, [("1", "new", 1, 1), ("2", "new", 1, 1)])
    b = _events(spark, [("1", "filled", 3, 3), ("1", "new", 1, 1)])
    path = tmp_folder + "/orders"
    merge_order_events(spark, a, path)
    merge_order_events(spark, b, path)
    merge_order_events(spark, b, path)
    st = {r["order_id"]: r for r in read_order_state(spark, path).collect()}
    assert st["1"]["status"] == "filled" and st["1"]["event_count"] == 2
    assert st["2"]["event_count"] == 1


def test_latest_quote_ties(spark):
    rows = [(1, "A", 10.0, 100, "X", [], _t(2)), (2, "A", 11.0, 100, "X", [], _t(2)),
            (3, "A", 0.0, 100, "X", [], _t(3)), (4, "A", None, 100, "X", [], _t(4)),
            (5, "B", -1.0, 100, "X", [], _t(2))]
    q = broker.latest_quotes(spark.createDataFrame(rows, schemas.TRADE_PRINTS)).collect()
    assert [(r["symbol"], r["price"], r["trade_id"]) for r in q] == [("A", 11.0, 2)]


def test_bars_csv_round_trip(spark, tmp_folder):
    rows = [("A", dt.date(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 10),
            ("B", dt.date(2024, 1, 3), 3.25, 4.0, 2.5, 3.5, None),
            ("B", dt.date(2024, 1, 4), None, 4.0, 2.5, 1e-7, 5)]
    df = spark.createDataFrame(rows, "symbol string, date date, open double, high double, "
                                     "low double, close double, volume bigint")
    bar_source.write_bars(df, tmp_folder + "/csv", fmt="csv")
    back = bar_source.read_bars_csv(spark, tmp_folder + "/csv").select(*schemas.BAR_COLUMNS)
    assert back.count() == 3 and back.exceptAll(df).count() == 0


def test_a_symbol_is_stored_in_one_file(spark, tmp_folder):
    days = F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("id").cast("int"))
    rows = spark.range(40, numPartitions=4).select(
        F.concat(F.lit("S"), F.col("id") % 3).alias("symbol"), days.alias("date"),
        *[F.lit(1.0).alias(c) for c in bar_source.PRICES], F.lit(5).cast("long").alias("volume"))
    bar_source.write_bars(rows, tmp_folder + "/bars")
    stored = spark.read.parquet(tmp_folder + "/bars")
    assert stored.count() == 40 and len(stored.inputFiles()) == 3
