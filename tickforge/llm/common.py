"""Shared steps of the corpus operators: stored intermediate tables and connected components."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tickforge.session import scratch_path

ROWS_AT_ONCE = 256


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the session's shared work folder and read it back.

    This cuts lineage so a lost executor costs only a re-read, and gives later joins plain
    exchanges on both sides, which adaptive execution can split when a key is hot.
    """
    path = scratch_path(df.sparkSession, "corpus", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """(row, doc): every row as a struct under a number of its own.

    The table is stored, so the numbers hold however often it is read. They tell apart repeated rows
    and rows without an id, and the struct keeps any column name out of the way.
    """
    return stored(df.select(F.monotonically_increasing_id().alias("row"),
                            F.struct(F.col("*")).alias("doc")), name)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII strings take the fast built-in path."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, upper, upper.lower())))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node of an undirected link table; root is the smallest node reached.

    Alternates two star contractions: every node hands its larger neighbours to its smallest
    neighbour, then its smaller ones. The table never grows beyond its links and needs about
    log(longest path) passes, each a stored table. Nodes without a link do not appear.
    """
    u, v = F.col("u"), F.col("v")
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .filter(u != v).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(u.alias("node"), v.alias("root")).unionByName(
                edges.select(v.alias("node"), v.alias("root")).distinct())
        before = state
        both = edges.unionByName(edges.select(v.alias("u"), u.alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        large = both.filter(v > u).join(lowest, "u").select(v.alias("u"), F.col("low").alias("v"))
        large = stored(large.distinct(), "large-star")
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(
            F.explode(F.array(F.struct(u.alias("x"), F.col("low").alias("y")),
                              F.struct(v.alias("x"), F.col("low").alias("y")))).alias("e"))
        small = small.select(F.col("e.x").alias("u"), F.col("e.y").alias("v"))
        edges = stored(small.filter(u != v).distinct(), "small-star")


def map_column(df: DataFrame, source: str, target: str, kind: DataType, work: Callable,
               done: Callable = None) -> DataFrame:
    """`df` with a column that `work` makes from the Arrow array of another, replacing its namesake.

    It sees a few rows at a time, so long texts don't pile up in a worker. `done` is called in the
    worker after a task's last row.
    """
    kept = [f for f in df.schema.fields if f.name != target]
    schema = StructType([*kept, StructField(target, kind)])

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in kept), work(part.column(source))],
                    names=schema.names)
        if done:
            done()
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)
