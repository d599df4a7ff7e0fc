import datetime as dt

from pyspark.sql import functions as F

from tickforge import schemas
from tickforge.operators import reports, sketches
from tickforge.operators.asof import asof


def runs(spark, rows):
    return spark.createDataFrame(rows, schemas.BOT_RUNS)


def _trade(action):
    return (dt.datetime(2026, 1, 5, 9, 35), "A", "BUY", action, 0.6)


def test_action_counts(spark):
    t = [_trade(a) for a in ["BUY 1", "SELL 2", "HOLD", "SKIP x", "SKIP y", None, " BUY"]]
    r = runs(spark, [(1, dt.datetime(2026, 1, 5, 9, 35), "1", "2", [], t),
                     (1, dt.datetime(2026, 1, 5, 9, 35), "1", "2", [], t),
                     (1, dt.datetime(2026, 1, 6, 9, 35), "1", "2", [], None)])
    row = reports.action_counts(r).first()
    assert (row["runs"], row["buys"], row["sells"], row["skips"]) == (2, 1, 1, 2)


def test_drawdowns(spark):
    r = runs(spark, [(1, dt.datetime(2026, 1, d, 9, 35), None, v, [], [])
                     for d, v in [(5, "100"), (6, "90"), (7, "120")]] +
             [(2, dt.datetime(2026, 1, 5, 9, 35), None, "100", [], [])])
    out = reports.drawdown_metrics(reports.equity_curve(r)).collect()
    assert len(out) == 1
    assert out[0]["range_drawdown_pct"] == -25.0 and out[0]["max_drawdown_pct"] == -10.0


def test_missing_value_counts_as_zero(spark):
    r = runs(spark, [(1, dt.datetime(2026, 1, 5, 9, 35), None, "100", [], []),
                     (1, dt.datetime(2026, 1, 6, 9, 35), None, None, [], [])])
    out = reports.drawdown_metrics(reports.equity_curve(r)).first()
    assert out["max_drawdown_pct"] == -100.0


def test_tie_underperforms(spark):
    s = spark.createDataFrame([(1, 5.0), (2, 6.0)], "account_id bigint, total_return_pct double")
    b = spark.createDataFrame([(1, 5.0), (2, 5.0)], "account_id bigint, index_return_pct double")
    got = {r["account_id"]: r["verdict"] for r in reports.compare_to_benchmark(s, b).collect()}
    assert got == {1: "UNDERPERFORMING", 2: "BEATING"}


def test_asof_across_years(spark):
    series = spark.createDataFrame(
        [(dt.date(2024, 12, 30), 1.0), (dt.date(2025, 1, 3), 2.0), (dt.date(2026, 6, 1), 3.0)],
        "date date, close double")
    q = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(2025, 1, 3),),
                               (dt.date(2026, 1, 2),), (dt.date(2024, 1, 1),)], "date date")
    back = {r["date"]: r["close"] for r in asof(q, series, ["close"]).collect()}
    fwd = {r["date"]: r["close"] for r in asof(q, series, ["close"], "forward").collect()}
    assert back == {dt.date(2025, 1, 1): 1.0, dt.date(2025, 1, 3): 2.0,
                    dt.date(2026, 1, 2): 2.0, dt.date(2024, 1, 1): None}
    assert fwd == {dt.date(2025, 1, 1): 2.0, dt.date(2025, 1, 3): 2.0,
                   dt.date(2026, 1, 2): 3.0, dt.date(2024, 1, 1): 1.0}


def test_recent_closed_orders_rank_and_text(spark):
    states = spark.createDataFrame(
        [(f"o{i}", 1, "A", "buy", False, "filled", 10.005 if i == 0 else None, str(i))
         for i in range(4)],
        "order_id string, account_id bigint, symbol string, side string, is_open boolean, "
        "status string, filled_avg_price double, qty_text string"
    ).withColumn("submitted_at", F.to_timestamp(F.lit("2025-03-01 23:30:00")))
    out = reports.recent_closed_orders(states, k=2).orderBy("rank").collect()
    assert [r["order_id"] for r in out] == ["o0", "o1"]
    assert out[0]["price_text"] == "10.01" or out[0]["price_text"] == "10.00"
    assert out[1]["price_text"] == "pending" and out[0]["side"] == "BUY"


def test_fill_latency_matches_exact_quantiles(spark):
    import random
    rnd = random.Random(3)
    base = dt.datetime(2025, 3, 3, 14, 30, tzinfo=dt.timezone.utc)
    rows, waits = [], []
    for i in range(500):
        w = rnd.randint(1, 3600)
        status = "filled" if i % 5 else "canceled"
        if status == "filled":
            waits.append(w)
        rows.append((f"o{i}", "A", "buy", status, base, base + dt.timedelta(seconds=w)))
    states = spark.createDataFrame(rows, "order_id string, symbol string, side string, "
                                         "status string, submitted_at timestamp, "
                                         "updated_at timestamp")
    out = reports.order_fill_latency(states).first()
    assert (out["orders"], out["filled"], out["fill_rate"]) == (500, 400, 0.8)
    waits.sort()
    n = len(waits)
    for q, got in [(0.5, out["median_fill_seconds"]), (0.95, out["p95_fill_seconds"])]:
        exact_rank = next(i for i, v in enumerate(waits, 1) if i >= q * n)
        ranks = [i for i, v in enumerate(waits, 1) if v == got]
        assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_watchlist_coverage(spark):
    wl = spark.createDataFrame([(1, "A", 0), (1, "A", 3), (1, "Z", 1)],
                               "account_id bigint, symbol string, priority int")
    clean = spark.createDataFrame([("A", dt.date(2026, 12, 30))], "symbol string, date date")
    live = spark.createDataFrame([("A",)], "symbol string")
    quotes = spark.createDataFrame([("Z", 1.0)], "symbol string, price double")
    got = {r["symbol"]: r for r in reports.watchlist_coverage(wl, clean, live, quotes).collect()}
    assert (got["A"]["has_bars"], got["A"]["scoreable"], got["A"]["has_quote"],
            got["A"]["duplicate_entry"]) == (True, True, False, True)
    assert (got["Z"]["has_bars"], got["Z"]["last_bar_date"], got["Z"]["has_quote"]) == (
        False, None, True)


def test_small_groups_of_accounts_are_counted_exactly(spark):
    rows = spark.range(9000).select(
        (F.col("id") % 10).cast("string").alias("symbol"), F.col("id").alias("account_id"), F.lit("buy").alias("side"),
        F.lit("2024-01-05 10:00:00").cast("timestamp").alias("submitted_at"))
    got = sketches.order_popularity(rows.union(rows)).collect()
    assert [(r.orders, r.accounts) for r in got] == [(1800, 900)] * 10
