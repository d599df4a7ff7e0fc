"""Per-account run and decision counts kept current as run records are appended.

Streaming deduplication on (account_id, run_time) drops a run delivered again in any later
batch; a streaming aggregation then keeps absolute totals per account in the state store, and
each micro-batch replaces the counts of the accounts it changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.operators.reports import _count_verb
from tickforge.streaming.store import PartitionedStore, bucket_of

BUCKETS = 8

COUNTS = T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("runs", T.LongType()),
    T.StructField("buys", T.LongType()), T.StructField("sells", T.LongType()),
    T.StructField("skips", T.LongType())])


def count_updates(runs_stream: DataFrame) -> DataFrame:
    runs = runs_stream.dropDuplicates(["account_id", "run_time"])
    per_run = runs.select("account_id", _count_verb("BUY").alias("b"),
                          _count_verb("SELL").alias("s"), _count_verb("SKIP").alias("k"))
    return per_run.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("b").cast("bigint").alias("buys"),
        F.sum("s").cast("bigint").alias("sells"), F.sum("k").cast("bigint").alias("skips"))


def _store(spark: SparkSession, path: str) -> PartitionedStore:
    return PartitionedStore(spark, path, COUNTS, bucket_of("account_id", BUCKETS))


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    return _store(spark, path).read()


def merge_counts(spark: SparkSession, updates: DataFrame, path: str) -> None:
    """Updated accounts take their new absolute totals; other accounts keep theirs."""
    store = _store(spark, path)
    upd = updates.select(*COUNTS.fieldNames())
    touched = store.parts_of(upd)
    if touched:
        keep = store.read(touched).join(upd.select("account_id"), "account_id", "left_anti")
        store.replace(keep.unionByName(upd), touched)


def start_count_stream(runs_stream: DataFrame, path: str, checkpoint: str,
                       trigger: dict = None):
    spark = runs_stream.sparkSession

    def apply(df, batch_id):
        merge_counts(spark, df, path)

    writer = (count_updates(runs_stream).writeStream.outputMode("update")
              .foreachBatch(apply).option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
