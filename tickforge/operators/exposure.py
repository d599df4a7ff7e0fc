"""Where money is invested, and how much of it a bad day could cost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.functions.columns import ratio, to_double
from tickforge.sources.broker import current_position_rows


def exposure_totals(snapshots: DataFrame) -> DataFrame:
    """Current positions, value and P/L per account, per symbol and overall, from one aggregation."""
    held = current_position_rows(snapshots).select("account_id", "symbol", *[
        F.coalesce(to_double(c), F.lit(0.0)).alias(c) for c in ("market_value", "unrealized_pl")])
    levels = held.groupingSets([["account_id"], ["symbol"], []], "account_id", "symbol").agg(
        F.when(F.grouping("account_id") == 0, "account").when(F.grouping("symbol") == 0, "symbol")
        .otherwise("total").alias("level"),
        F.count("*").alias("positions"), F.sum("market_value").alias("market_value"),
        F.sum("unrealized_pl").alias("pnl"))
    total = held.agg(F.sum("market_value").alias("_total"))
    return levels.crossJoin(F.broadcast(total)).select(
        "level", "account_id", "symbol", "positions", "market_value", "pnl",
        (100 * ratio("market_value", "_total")).alias("share_pct"))


def portfolio_risk(positions: DataFrame, returns: DataFrame, sessions: DataFrame,
                   scenarios: int = 252) -> DataFrame:
    """Loss that each account's current positions would rarely exceed in a day.

    The returns of the latest `scenarios` sessions are replayed on the positions. `var_95` is the
    loss of the day ranked just above the worst 5% of them, `var_99` likewise, and `shortfall_95` the mean
    loss of those days. Days without a return for a symbol leave its value as it is.
    """
    days = sessions.select("date").distinct().orderBy(F.desc("date")).limit(scenarios)
    replayed = returns.join(F.broadcast(days), "date").filter("return_cc IS NOT NULL").select(
        "symbol", "date", "return_cc")
    value = F.col("qty") * F.col("current_price")
    held = positions.withColumn("value", value)
    book = held.groupBy("account_id").agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("invested"),
                                          F.count_if(F.col("value").isNull()).alias("unvalued"))
    results = held.filter("value IS NOT NULL").join(replayed, "symbol").groupBy("account_id", "date").agg(
        F.sum(F.col("value") * F.col("return_cc")).alias("result"))
    results = results.groupBy("account_id").agg(F.collect_list("result").alias("days"))
    # Sessions without any return are days without a profit or loss.
    quiet = F.array_repeat(F.lit(0.0), F.lit(scenarios) - F.size("days"))
    ranked = results.select("account_id", F.array_sort(F.concat("days", quiet)).alias("days"))
    worst = -(-scenarios // 20)
    loss = lambda c: F.coalesce(F.lit(0.0) - c, F.lit(0.0))
    mean = F.aggregate(F.slice("days", 1, worst), F.lit(0.0), lambda a, b: a + b) / worst
    return book.join(ranked, "account_id", "left").select(
        "account_id", "invested", "unvalued", loss(F.col("days")[worst - 1]).alias("var_95"),
        loss(F.col("days")[-(-scenarios // 100) - 1]).alias("var_99"), loss(mean).alias("shortfall_95"))
