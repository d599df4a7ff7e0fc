"""Near-duplicate documents by SimHash fingerprints and one-wildcard segment variants.

Two 64-bit fingerprints that differ in at most k bits, cut into k // 2 + 1 segments, have a
segment in which they differ in at most one bit. Every fingerprint is therefore indexed under each
of its segments with each bit of it left out: 64 entries whatever k is. Fingerprints that share an
entry are candidates, and the join itself verifies their full distance.
"""

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.llm.common import connected_components, numbered, stored

BITS = 64
CHUNK = 1 << 16


def fingerprint(text: bytes, shingle: int, seed: int = 42) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = text.lower().split()  # bytes: only A-Z change, and only ASCII white space separates
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, width = ends - lengths, min(shingle, len(words))
    starts, ends = starts[:len(words) - width + 1], ends[width - 1:]
    votes, digest = np.zeros(BITS, np.int64), xxhash.xxh64_digest
    for i in range(0, len(starts), CHUNK):
        hashes = b"".join([digest(joined[s:e], seed) for s, e in
                           zip(starts[i:i + CHUNK].tolist(), ends[i:i + CHUNK].tolist())])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big", signed=True)


def simhash(text: str, shingle: int, seed: int = 42) -> Column:
    """Fingerprint column of a text column; NULL counts as an empty text."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle, seed) for t in texts], dtype="int64")

    return hashed(F.coalesce(F.col(text).cast("binary"), F.lit(b"")))


def segment_masks(max_bits: int) -> list[int]:
    """One mask per segment; together they cover all 64 bits."""
    cuts = np.linspace(0, BITS, max_bits // 2 + 2).astype(int).tolist()
    return [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]


def _signed(value: int) -> Column:
    return F.lit(value - (1 << BITS) if value >> (BITS - 1) else value).cast("long")


def fingerprint_links(fingerprints: DataFrame, max_bits: int, col: str = "fingerprint") -> DataFrame:
    """(a, b), a < b: every pair of distinct fingerprints at most `max_bits` bits apart, once.

    `fingerprints` holds each value once. A pair can share many entries; only its first close
    segment reports it, at the differing bit, or at the segment's lowest bit if it has none.
    """
    masks = segment_masks(max_bits)
    owner = [next(m for m in masks if m >> bit & 1) for bit in range(BITS)]
    value = F.col(col)
    entries = F.array(*[F.struct(F.lit(bit).alias("bit"),
                                 value.bitwiseAND(_signed(mask & ~(1 << bit))).alias("rest"))
                        for bit, mask in enumerate(owner)])
    index = fingerprints.select(value.alias("fp"), F.inline(entries))
    a, b = index.alias("a"), index.alias("b")
    differ = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    reporter = F.lit(None).cast("int")
    for mask in reversed(masks):
        part = differ.bitwiseAND(_signed(mask))
        lowest = (mask & -mask).bit_length() - 1
        at = F.when(part == 0, F.lit(lowest)).otherwise(F.bit_count(part - 1).cast("int"))
        at = F.when(part == _signed(1 << (BITS - 1)), F.lit(BITS - 1)).otherwise(at)
        reporter = F.when(F.bit_count(part) <= 1, at).otherwise(reporter)
    # The stored fingerprints look small enough to broadcast, but their entries are 64 times as many.
    return a.join(b.hint("merge"), (F.col("a.bit") == F.col("b.bit")) & (F.col("a.rest") == F.col("b.rest"))
                  & (F.col("a.fp") < F.col("b.fp")) & (F.bit_count(differ) <= max_bits)
                  & (F.col("a.bit") == reporter)).select(F.col("a.fp").alias("a"),
                                                         F.col("b.fp").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """(id, fingerprint, component_id) for every row of `docs`.

    component_id is the smallest id reachable over links of at most `max_bits` differing bits.
    NULL and empty texts have fingerprint 0 and are linked like any other. Repeated rows come back
    as often as they came in. A NULL id is never a component's id unless it has no other. Copies
    share one fingerprint, so only distinct fingerprints are indexed and linked.
    """
    docs = stored(docs.select(F.col(id_col).alias("id"), simhash(text_col, shingle)
                              .alias("fingerprint")), "fingerprints")
    heads = stored(docs.groupBy("fingerprint").agg(F.min("id").alias("head")), "heads")
    roots = connected_components(fingerprint_links(heads, max_bits), "a", "b")
    linked = heads.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    linked = linked.select("fingerprint", "head", F.coalesce("root", "fingerprint").alias("root"))
    lowest = linked.groupBy("root").agg(F.min("head").alias("component_id"))
    classes = stored(linked.join(lowest, "root").select("fingerprint", "component_id"), "classes")
    return docs.join(classes, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """`docs` without the near copies: of each component one row stays, one with the smallest id.

    All columns are kept. Repeated rows are copies of each other, and a row without an id stays only
    if its component has no id.
    """
    rows = numbered(docs, "numbered-rows")
    own_id = F.col(f"doc.{id_col}")
    key = F.struct(own_id.isNull().alias("no_id"), own_id.alias("id"), "row")
    found = near_duplicates(rows.select(key.alias("key"), F.col(f"doc.{text_col}").alias("text")),
                            "key", "text", shingle, max_bits)
    # Once stored, a short list of copies is known to be short, and the documents need no shuffle.
    copies = stored(found.filter(F.col("key.row") != F.col("component_id.row")).select("key.row"), "copies")
    return rows.join(copies, "row", "left_anti").select("doc.*")
