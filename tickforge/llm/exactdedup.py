"""Exact duplicates by progressive refinement: length, then a prefix hash, then the full hash.

Each step looks only at texts whose group of the step before has several members, so full texts
are hashed and moved only where a duplicate is still possible.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.common import ascii_lower, stored

PREFIX = 128


def normalised(text_col: str = "text"):
    """The text that is compared: A-Z in lower case, NULL as an empty text."""
    return ascii_lower(F.coalesce(F.col(text_col), F.lit("")))


def _shared(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows whose keys at least two rows have."""
    groups = rows.groupBy(*keys).agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    return rows.join(groups, list(keys), "left_semi")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text", digest_col: str = None) -> DataFrame:
    """(id, keep_id, group_size, kept) for every row; the largest id of equal texts stays.

    `digest_col` names a further column for the SHA-256 of the compared text. It costs a hash of the
    texts that have no duplicate too.

    Repeated rows are equal texts that share an id: each counts, and all with the kept id stay. Rows
    without an id are dropped if their group has an id to keep, else all of them stay.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    keys = stored(rows.select("id", F.octet_length("text").alias("length"), F.xxhash64(
        ascii_lower(F.left("text", F.lit(PREFIX)))).alias("head")), "text-keys")
    open_rows = stored(_shared(_shared(keys, "length"), "length", "head"), "open-rows")
    ids = open_rows.select(F.col("id").alias("open_id")).distinct()
    full = stored(rows.join(ids, F.col("id").eqNullSafe(F.col("open_id")), "left_semi")
                  .select("id", F.sha2(normalised(), 256).alias("digest")), "full-hashes")
    groups = stored(full.groupBy("digest").agg(F.max("id").alias("keep_id"),
                                               F.count("*").alias("group_size")), "text-groups")
    compared = full.join(groups, "digest").select("id", "keep_id", "group_size", "digest")
    others = rows.select("id", F.sha2(normalised(), 256).alias("digest")) if digest_col else (
        keys.select("id", F.lit(None).cast("string").alias("digest")))
    alone = others.join(ids, F.col("id").eqNullSafe(F.col("open_id")), "left_anti").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    return compared.unionByName(alone).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        *([F.col("digest").alias(digest_col)] if digest_col else []))
