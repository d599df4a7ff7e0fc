"""Audits of the raw bar feed: defect counts and vendor revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.functions.columns import rel, utc_date, weekday
from tickforge.sources.bars import PRICES, VERSION, delivery_rank, normalize_bars, \
    quarantine_reason

ALL = ["symbol", "date", "open", "high", "low", "close", "volume", "received_at"]


def _distinct_rows(raw: DataFrame) -> DataFrame:
    """Distinct feed rows with their delivery count; repeats collapse map-side first."""
    return normalize_bars(raw).groupBy(*ALL).agg(F.count(F.lit(1)).alias("_n"))


def bar_quality_report(raw: DataFrame) -> DataFrame:
    """Per symbol: rows, repeats, keys, revised keys, late, null-price, weekend and
    quarantined counts of the raw feed."""
    rows = _distinct_rows(raw)
    late = utc_date("received_at") > F.col("date")
    null_price = None
    for c in PRICES:
        cond = F.col(c).isNull()
        null_price = cond if null_price is None else (null_price | cond)
    per_key = rows.groupBy("symbol", "date").agg(
        F.sum("_n").alias("raw_rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(F.struct(*VERSION)).alias("versions"),
        F.sum(F.when(late, F.col("_n")).otherwise(0)).alias("late_rows"),
        F.sum(F.when(null_price, F.col("_n")).otherwise(0)).alias("null_price_rows"),
        F.max(delivery_rank()).alias("v"))
    per_key = per_key.select(
        "*", F.col("v.open").alias("open"), F.col("v.high").alias("high"),
        F.col("v.low").alias("low"), F.col("v.close").alias("close"))
    per_key = per_key.withColumn("_q", quarantine_reason().isNotNull()).withColumn(
        "_weekend", weekday("date") >= 5)
    out = per_key.groupBy("symbol").agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.sum(F.col("raw_rows") - F.col("distinct_rows")).alias("repeated_rows"),
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("versions") >= 2).alias("revised_keys"),
        F.sum("late_rows").alias("late_rows"), F.sum("null_price_rows").alias("null_price_rows"),
        F.sum(F.when(F.col("_weekend"), F.col("raw_rows")).otherwise(0)).alias("weekend_rows"),
        F.count_if(F.col("_q")).alias("quarantined_keys"))
    return out.select("symbol", *[F.col(c).cast("bigint").alias(c) for c in [
        "raw_rows", "repeated_rows", "keys", "revised_keys", "late_rows", "null_price_rows",
        "weekend_rows", "quarantined_keys"]])


def late_bar_corrections(raw: DataFrame) -> DataFrame:
    """Keys the vendor re-delivered with changed values: first and final close and times."""
    rows = _distinct_rows(raw)
    per_key = rows.groupBy("symbol", "date").agg(
        F.count_distinct(F.struct(*VERSION)).alias("versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("final_received_at"),
        F.min(F.struct("received_at", F.col("close").isNull().alias("_nc"), "close")).alias("f"),
        F.max(delivery_rank()).alias("v"))
    out = per_key.filter(F.col("versions") >= 2)
    return out.select(
        "symbol", "date", "versions", "first_received_at", "final_received_at",
        F.col("f.close").alias("first_close"), F.col("v.close").alias("final_close"),
        (F.lit(100.0) * rel("v.close", "f.close")).alias("close_change_pct"))
