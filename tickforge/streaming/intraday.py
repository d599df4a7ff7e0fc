"""Five-minute price bars, kept current from the print stream.

Valid prints are stored by hour, each trade once. A batch touches the hours that it has prints for:
their prints are merged and their bars built anew. So a print counts however late it arrives, and a
batch that is applied twice changes nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickforge.functions.columns import nan_to_null
from tickforge.streaming.store import PartitionedStore

PRINTS = T.StructType([
    T.StructField("trade_id", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()), T.StructField("size", T.LongType()),
    T.StructField("ts", T.TimestampType())])
BARS = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("bar_start", T.TimestampType()),
    *[T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close")],
    T.StructField("volume", T.LongType()), T.StructField("prints", T.LongType())])
HOUR = 3_600_000_000


def _hour(column: str) -> F.Column:
    return F.floor(F.unix_micros(column) / HOUR).cast("string")


def intraday_bars(prints: DataFrame, minutes: int = 5) -> DataFrame:
    """One bar per symbol and interval with a valid print; intervals start at full `minutes` in UTC.

    Bars are built from mergeable minima, maxima and sums, so a busy symbol shrinks to one row per
    task and interval before the shuffle. Each trade must come once.
    """
    width = minutes * 60_000_000
    start = F.timestamp_micros(F.floor(F.unix_micros("ts") / width) * width)
    tick = F.struct("ts", "trade_id", "price")
    bars = prints.groupBy("symbol", start.alias("bar_start")).agg(
        F.min(tick).alias("first"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max(tick).alias("last"), F.sum("size").alias("volume"), F.count("*").alias("prints"))
    return bars.select("symbol", "bar_start", F.col("first.price").alias("open"), "high", "low",
                       F.col("last.price").alias("close"), "volume", "prints")


def valid_prints(prints: DataFrame) -> DataFrame:
    """Prints with a positive price, each trade once."""
    rows = prints.withColumn("price", nan_to_null("price")).filter("price > 0")
    return rows.select(*PRINTS.fieldNames()).dropDuplicates(["trade_id"])


def _stores(spark: SparkSession, path: str) -> tuple[PartitionedStore, PartitionedStore]:
    return (PartitionedStore(spark, f"{path}/prints", PRINTS, _hour("ts")),
            PartitionedStore(spark, f"{path}/bars", BARS, _hour("bar_start")))


def merge_prints(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Bring the bar table at `path` up to date with a batch of prints."""
    prints, bars = _stores(spark, path)
    hours = prints.parts_of(valid_prints(batch))
    if hours:
        merged = prints.read(hours).unionByName(valid_prints(batch)).dropDuplicates(["trade_id"])
        prints.replace(merged, hours)
        bars.replace(intraday_bars(prints.read(hours)), hours)


def read_intraday_bars(spark: SparkSession, path: str) -> DataFrame:
    """The current bar table."""
    return _stores(spark, path)[1].read()


def start_intraday_stream(stream: DataFrame, path: str, checkpoint: str,
                          trigger: dict = None) -> StreamingQuery:
    """Merge every micro-batch of a print stream into the bar table."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _: merge_prints(batch.sparkSession, batch, path))
    return (writer.trigger(**trigger) if trigger else writer).start()
