"""Execution monitoring: what orders cost against the market, how they bunch, and which went astray."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.columns import nan_to_null, rel, utc_date
from tickforge.sources.runlog import flatten_run_log

MINUTE = 60_000_000
PRICE = "decimal(20,9)"


def order_bursts(states: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Each account's orders in bursts: an order later than `gap_minutes` after the last starts a new one.

    Orders in one slot of that length always belong together, so they are first counted per slot, and
    only slots, of which a day has few however busy the account is, are put in order.
    """
    gap = gap_minutes * MINUTE
    slot = F.floor(F.unix_micros("submitted_at") / gap)
    slots = states.groupBy("account_id", slot.alias("slot")).agg(
        F.min("submitted_at").alias("first"), F.max("submitted_at").alias("last"),
        F.count("*").alias("n"), F.collect_set(F.struct("symbol", "side")).alias("kinds"))
    series = Window.partitionBy("account_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(series))
    slots = slots.withColumn("new", (F.coalesce(pause > gap, F.lit(True))).cast("int"))
    slots = slots.withColumn("burst", F.sum("new").over(series))
    kinds = F.size(F.array_distinct(F.flatten(F.collect_list("kinds"))))
    bursts = slots.groupBy("account_id", "burst").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("orders"),
        (F.sum("n") - kinds).alias("repeats"))
    day = Window.partitionBy("account_id", utc_date("started_at")).orderBy("started_at")
    return bursts.select("account_id", "started_at", "ended_at", "orders", "repeats",
                         F.row_number().over(day).alias("burst_of_day"))


def fill_slippage(states: DataFrame, prints: DataFrame, before_minutes: int = 5,
                  bucket_minutes: int = 60) -> DataFrame:
    """What each filled order paid or earned beside the market while it was open.

    An order's prints lie between two instants, so their number, volume and value are differences of
    running totals at both. Totals run within time buckets of a symbol and start from the earlier
    buckets' sums. So a busy symbol is many tasks, and no order is paired with its prints.
    """
    filled = states.filter((F.col("status") == "filled") & F.col("side").isin("buy", "sell")
                           & (F.col("filled_qty") > 0) & (F.col("filled_avg_price") > 0))
    sent, done = F.unix_micros("submitted_at"), F.unix_micros("updated_at")
    opened = sent - before_minutes * MINUTE
    # Step 0 comes before the prints of the same instant, step 2 after them.
    probe = lambda name, at, step: F.struct(F.lit(name).alias("probe"), at.alias("at"), F.lit(step).alias("step"))
    orders = filled.filter(done >= opened)
    probes = orders.select("symbol", "order_id", opened.alias("opened"), F.inline(F.array(
        probe("open", opened, 0), probe("sent", F.least(sent, done), 2), probe("done", done, 2))))
    valid = prints.withColumn("price", nan_to_null("price")).filter("price > 0").dropDuplicates(["trade_id"])
    exact = F.col("price").cast(PRICE)
    ticks = valid.select("symbol", F.unix_micros("ts").alias("at"), F.lit(1).alias("step"), "trade_id",
                         F.struct(F.unix_micros("ts").alias("at"), "trade_id", "price").alias("tick"),
                         F.col("size").alias("volume"), (exact * F.col("size")).alias("value"))
    rows = ticks.unionByName(probes, allowMissingColumns=True).withColumn(
        "bucket", F.floor(F.col("at") / (bucket_minutes * MINUTE)))

    totals = lambda over: {"n": F.count("tick").over(over), "sum_volume": F.sum("volume").over(over),
                           "sum_value": F.sum("value").over(over), "last": F.max("tick").over(over)}
    running = Window.partitionBy("symbol", "bucket").orderBy("at", "step", "trade_id").rowsBetween(
        Window.unboundedPreceding, 0)
    asked = rows.withColumns(totals(running)).filter("probe IS NOT NULL")
    buckets = rows.groupBy("symbol", "bucket").agg(
        F.count("tick").alias("bn"), F.sum("volume").alias("bvolume"), F.sum("value").alias("bvalue"),
        F.max("tick").alias("blast"))
    earlier = Window.partitionBy("symbol").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("symbol", "bucket", F.sum("bn").over(earlier).alias("bn"),
                             F.sum("bvolume").over(earlier).alias("bvolume"),
                             F.sum("bvalue").over(earlier).alias("bvalue"), F.max("blast").over(earlier).alias("blast"))
    total = lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    asked = asked.join(buckets, ["symbol", "bucket"]).select(
        "order_id", "probe", "opened", total("n", "bn").alias("n"), total("sum_volume", "bvolume").alias("volume"),
        total("sum_value", "bvalue").alias("value"), F.coalesce("last", "blast").alias("last"))

    at = lambda name, column: F.max(F.when(F.col("probe") == name, F.col(column)))
    during = lambda column: at("done", column) - at("open", column)
    found = asked.groupBy("order_id").agg(
        during("n").alias("prints"), during("volume").alias("volume"), during("value").alias("value"),
        F.max(F.when((F.col("probe") == "sent") & (F.col("last.at") >= F.col("opened")), F.col("last.price")))
        .alias("quote")).filter("prints > 0")
    cost = 100 * rel("filled_avg_price", "quote") * F.when(F.col("side") == "buy", 1).otherwise(-1)
    out = orders.join(found, "order_id").withColumn("slippage_pct", cost)
    return out.select(
        "order_id", "account_id", "symbol", "side", "filled_qty", "filled_avg_price", "prints", "quote",
        F.try_divide(F.col("value").cast("double"), F.col("volume").cast("double")).alias("market_price"),
        "slippage_pct", (F.col("filled_qty") * F.col("quote") * F.col("slippage_pct") / 100).alias("cost"))


def decision_order_audit(runs: DataFrame, states: DataFrame) -> DataFrame:
    """Logged trades beside the orders sent, per account, day, symbol and side.

    Orders count from the account's first logged run to its last.
    """
    span = runs.groupBy("account_id").agg(F.min(F.to_date("run_time")).alias("since"),
                                          F.max(F.to_date("run_time")).alias("until"))
    logged = flatten_run_log(runs).filter(F.col("verb").isin("BUY", "SELL") & F.col("ticker").isNotNull())
    logged = logged.select("account_id", F.to_date("run_time").alias("date"), F.col("ticker").alias("symbol"),
                           F.col("verb").alias("side"), F.lit(1).alias("decision"), F.lit(0).alias("order"))
    sent = states.filter(F.col("side").isin("buy", "sell")).select(
        "account_id", utc_date("submitted_at").alias("date"), "symbol", F.upper("side").alias("side"),
        F.lit(0).alias("decision"), F.lit(1).alias("order"))
    counts = logged.unionByName(sent).groupBy("account_id", "date", "symbol", "side").agg(
        F.sum("decision").alias("decisions"), F.sum("order").alias("orders"))
    finding = F.when(F.col("decisions") == F.col("orders"), "matched").when(
        F.col("decisions") > F.col("orders"), "missing_order").otherwise("missing_decision")
    return counts.join(span, "account_id").filter(F.col("date").between(F.col("since"), F.col("until"))).select(
        "account_id", "date", "symbol", "side", "decisions", "orders", finding.alias("finding"))
