"""The persistent order table: an upsert of broker order events keyed by order id.

It is two tables by the month an order was submitted in, which all of its events share: the distinct
events seen so far (the source of truth) and the state folded from them. A merge adds a batch's events
to its months and folds those months again. Re-applying a batch, for example after a restart, finds
its events stored already and folds to the same state, so nothing is lost or counted twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickforge import schemas
from tickforge.sources.broker import ORDER_STATE_COLUMNS, order_states
from tickforge.streaming.store import PartitionedStore, month_of

EVENT_KEY = ["order_id", "status", "updated_at"]
STATE = T.StructType([
    *[schemas.ORDER_EVENTS[c] for c in ("order_id", "account_id", "symbol", "side", "order_type", "time_in_force")],
    *[T.StructField(c, T.DoubleType()) for c in ("qty", "filled_qty", "filled_avg_price")],
    *[schemas.ORDER_EVENTS[c] for c in ("status", "submitted_at", "updated_at")],
    T.StructField("is_open", T.BooleanType()), T.StructField("event_count", T.LongType()),
    T.StructField("qty_text", T.StringType())])


def _stores(spark: SparkSession, path: str) -> tuple[PartitionedStore, PartitionedStore]:
    month = month_of("submitted_at")
    return (PartitionedStore(spark, f"{path}/events", schemas.ORDER_EVENTS, month),
            PartitionedStore(spark, f"{path}/state", STATE, month))


def merge_order_events(spark: SparkSession, events: DataFrame, path: str) -> None:
    """Upsert a batch of order events into the order table at `path`."""
    stored, state = _stores(spark, path)
    batch = events.select(*schemas.ORDER_EVENTS.fieldNames())
    months = stored.parts_of(batch)
    if months:
        stored.replace(stored.read(months).unionByName(batch).dropDuplicates(EVENT_KEY), months)
        state.replace(order_states(stored.read(months)), months)


def read_order_state(spark: SparkSession, path: str) -> DataFrame:
    """Current state of every order in the table."""
    return _stores(spark, path)[1].read()


def state_columns():
    return ORDER_STATE_COLUMNS


def start_order_stream(stream, path: str, checkpoint: str, trigger: dict = None):
    """Merge every micro-batch of a streaming order event feed into the order table."""
    spark = stream.sparkSession

    def apply(df, batch_id):
        merge_order_events(spark, df, path)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
