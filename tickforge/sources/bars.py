"""Vendor bar feed: reading, normalising and reducing deliveries to one clean bar per day.

The feed re-delivers a (symbol, date) key with exact repeats, late rows and revisions. The
current version of a key is its latest delivery; among deliveries received at the same instant
the greatest close, then the greatest volume wins (NULLs lose). Current versions that are not a
valid trading bar are quarantined with a reason instead of being silently dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge import schemas
from tickforge.functions.columns import nan_to_null, weekday

PRICES = ["open", "high", "low", "close"]
VERSION = ["open", "high", "low", "close", "volume"]


def normalize_bars(raw: DataFrame) -> DataFrame:
    """Raw feed rows with NaN prices turned into NULL; all other values as delivered."""
    return raw.select(
        "symbol", "date", *[nan_to_null(c).alias(c) for c in PRICES], "volume", "received_at")


def delivery_rank(prefix: str = "") -> F.Column:
    """Ordering struct whose maximum is the current version of a key.

    received_at first, then close and volume (a NULL sorts lowest, so it loses), then the
    remaining prices so that the choice is deterministic whatever the row order.
    """
    p = prefix
    return F.struct(
        F.col(p + "received_at").alias("received_at"), F.col(p + "close").alias("close"),
        F.col(p + "volume").alias("volume"), F.col(p + "open").alias("open"),
        F.col(p + "high").alias("high"), F.col(p + "low").alias("low"))


def current_versions(bars: DataFrame) -> DataFrame:
    """One row per (symbol, date): the current version of a normalised feed.

    A single aggregation whose partial step collapses repeats map-side before the shuffle.
    """
    cur = bars.groupBy("symbol", "date").agg(F.max(delivery_rank()).alias("v"))
    return cur.select("symbol", "date", "v.open", "v.high", "v.low", "v.close", "v.volume",
                      "v.received_at")


def quarantine_reason() -> F.Column:
    """Why a current version is not a tradable bar, or NULL when it is."""
    non_positive = None
    for c in PRICES:
        cond = F.col(c) <= 0
        non_positive = cond if non_positive is None else (non_positive | cond)
    return (F.when(weekday("date") >= 5, F.lit("weekend"))
            .when(non_positive, F.lit("non_positive_price"))
            .when(F.col("high") < F.col("low"), F.lit("high_below_low")))


def split_current(raw: DataFrame):
    """(clean bars, quarantined keys) from raw feed rows."""
    cur = current_versions(normalize_bars(raw)).withColumn("reason", quarantine_reason())
    clean = cur.filter(F.col("reason").isNull()).drop("reason")
    quarantined = cur.filter(F.col("reason").isNotNull())
    return clean, quarantined


def clean_bars(raw: DataFrame) -> DataFrame:
    """One clean current bar per (symbol, date), with the raw values of that version."""
    return split_current(raw)[0]


def by_symbol(rows: DataFrame) -> DataFrame:
    """Rows brought together by symbol, so that a symbol's folder gets one file and not one per task."""
    return rows.hint("rebalance", "symbol")


def write_clean_bars(clean: DataFrame, path: str) -> None:
    """Replace the clean bar table, one folder per symbol."""
    by_symbol(clean).write.mode("overwrite").partitionBy("symbol").parquet(path)


def write_quarantine(quarantined: DataFrame, path: str) -> None:
    quarantined.write.mode("overwrite").parquet(path)


CLEAN_BARS = T.StructType(
    [f for f in schemas.DAILY_BARS.fields])


def read_clean_bars(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CLEAN_BARS).parquet(path).select(*[f.name for f in CLEAN_BARS])


def read_bars_csv(spark: SparkSession, path: str, symbol: str = None) -> DataFrame:
    """Per-symbol vendor CSVs with a header row (Date, Open, High, Low, Close, Volume).

    Columns are matched by name, whatever order the vendor wrote them in, and cast from text.
    The symbol is the given one, else a `symbol` column or partition folder, else the file's
    base name.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False).csv(path)
           .withColumn("_file", F.col("_metadata.file_name")))
    by_name = {c.lower(): c for c in raw.columns}
    if symbol:
        sym = F.lit(symbol)
    elif "symbol" in by_name:
        sym = F.col(by_name["symbol"]).cast("string")
    else:
        sym = F.regexp_extract("_file", r"^(.*?)(\.[^.]*)?$", 1)

    def pick(name, typ):
        return F.expr(f"try_cast(`{by_name[name]}` AS {typ})") if name in by_name else F.lit(
            None).cast(typ)

    return raw.select(
        sym.alias("symbol"), F.to_date(F.col(by_name["date"])).alias("date"),
        *[nan_to_null(pick(c, "double")).alias(c) for c in PRICES],
        pick("volume", "bigint").alias("volume"))


def write_bars(bars: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite one dataset per symbol."""
    (by_symbol(bars.select(*schemas.BAR_COLUMNS)).write.mode("overwrite").partitionBy("symbol")
     .format(fmt).option("header", True).save(path))
