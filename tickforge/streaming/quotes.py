"""Last trade price per symbol, maintained from the print stream.

A streaming aggregation keeps the latest valid print per symbol in the state store (a print
older than the stored one never replaces it); each micro-batch emits the symbols it changed and
those rows replace the quote table's rows for them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.functions.columns import nan_to_null
from tickforge.streaming.store import PartitionedStore, bucket_of

BUCKETS = 8

QUOTES = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("price", T.DoubleType()),
    T.StructField("ts", T.TimestampType()), T.StructField("trade_id", T.LongType())])


def latest_print_updates(prints: DataFrame) -> DataFrame:
    valid = prints.withColumn("price", nan_to_null("price")).filter(F.col("price") > 0)
    agg = valid.groupBy("symbol").agg(F.max(F.struct("ts", "trade_id", "price")).alias("q"))
    return agg.select("symbol", "q.price", "q.ts", "q.trade_id")


def _store(spark: SparkSession, path: str) -> PartitionedStore:
    return PartitionedStore(spark, path, QUOTES, bucket_of("symbol", BUCKETS))


def read_quotes(spark: SparkSession, path: str) -> DataFrame:
    return _store(spark, path).read()


def merge_quotes(spark: SparkSession, updates: DataFrame, path: str) -> None:
    """Replace the quote rows of updated symbols, keeping the later print of old and new."""
    store = _store(spark, path)
    touched = store.parts_of(updates)
    if touched:
        both = store.read(touched).unionByName(updates.select(*QUOTES.fieldNames()))
        merged = both.groupBy("symbol").agg(F.max(F.struct("ts", "trade_id", "price")).alias("q"))
        store.replace(merged.select("symbol", "q.price", "q.ts", "q.trade_id"), touched)


def start_quote_stream(prints_stream: DataFrame, path: str, checkpoint: str,
                       trigger: dict = None):
    spark = prints_stream.sparkSession

    def apply(df, batch_id):
        merge_quotes(spark, df, path)

    writer = (latest_print_updates(prints_stream).writeStream.outputMode("update")
              .foreachBatch(apply).option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
