"""Benchmark passages in documents, by a prefix-filtered join on rare word shingles.

An item is cut into windows of consecutive words; an occurrence of a window is contamination. One
pass over the documents keeps only runs of words whose shingles are, by a filter of fixed size, all
in the benchmark. The runs hold every occurrence, so they give exact shingle counts. Each window
then joins on its rarest shingle alone, positions that leave no room for it are dropped, and the
rest are verified word for word. Equal runs are compared once, however many documents share them.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from tickforge.llm.common import map_column, stored

SHINGLE = 5
FILTER_BITS = 24
# Words are runs of a-z, 0-9 and anything beyond ASCII, after lower-casing A-Z.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 or 48 <= c <= 57
                   else 32 for c in range(256))
MIXED = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def slots(words: list[bytes], size: int) -> np.ndarray:
    """Filter position of each shingle of `size` words."""
    n = len(words) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
    mixed = np.zeros(n, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i:i + n]) * MIXED
        mixed ^= mixed >> np.uint64(29)
    return mixed >> np.uint64(64 - FILTER_BITS)


def item_windows(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """(item_id, words) for each window of each item; shorter items are one window."""
    def split(texts: pa.Array) -> pa.Array:
        return pa.array([[w.decode("utf-8", "replace") for w in words_of(t)]
                         for t in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.string()))

    words = map_column(items.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text")),
                       "text", "words", ArrayType(StringType()), split)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return words.filter(F.size("words") > 0).select("item_id", F.explode(F.transform(
        starts, lambda i: F.slice("words", i, window))).alias("words"))


def shingles(words: str, size):
    """(at, shingle) for every shingle of an array of words, counted from 0."""
    return F.transform(F.sequence(F.lit(0), F.size(words) - size), lambda i: F.struct(
        i.alias("at"), F.array_join(F.slice(words, i + 1, size), " ").alias("shingle")))


def shingle_filter(windows: DataFrame) -> tuple[np.ndarray, list[int]]:
    """Which filter positions the windows' shingles take, and the shingle sizes in use.

    Its size is fixed by FILTER_BITS; a larger benchmark only lets more words pass it.
    """
    def marks(rows: pa.Array) -> pa.Array:
        return pa.array([slots([w.encode() for w in r], min(SHINGLE, len(r))).tolist()
                         for r in rows.to_pylist()], pa.list_(pa.int64()))

    rows = map_column(windows.select("words"), "words", "slots", ArrayType(LongType()), marks)
    bit = F.explode("slots").alias("slot")
    taken = rows.select(bit).groupBy(F.shiftright("slot", 5).alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot & 31 as int)))").alias("bits")).toPandas()
    cells = np.zeros(1 << FILTER_BITS - 5, np.uint32)
    cells[taken["cell"].to_numpy(np.int64)] = taken["bits"].to_numpy(np.int64).astype(np.uint32)
    sizes = windows.select(F.least(F.size("words"), F.lit(SHINGLE)).alias("n")).distinct().collect()
    return np.unpackbits(cells.view(np.uint8), bitorder="little").astype(bool), sorted(
        r.n for r in sizes)


def benchmark_runs(docs: DataFrame, passes: np.ndarray, sizes: list[int]) -> DataFrame:
    """Adds (n_words, runs) to (id, text): disjoint runs of words whose shingles pass the filter."""
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(passes))
    kind = StructType().add("n_words", LongType()).add("runs", ArrayType(StringType()))
    arrow = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(pa.string()))])

    def runs(text: bytes | None, taken: np.ndarray) -> dict:
        words = words_of(text)
        cover = np.zeros(len(words) + 1, np.int64)  # how many passing shingles begin less end
        for size in sizes:
            starts = np.flatnonzero(taken[slots(words, size)])
            np.add.at(cover, starts, 1)
            np.add.at(cover, starts + size, -1)
        inside = np.concatenate([[False], np.cumsum(cover) > 0])
        edges = np.flatnonzero(np.diff(inside.astype(np.int8))).reshape(-1, 2).tolist()
        return {"n_words": len(words), "runs": [b" ".join(words[a:b]).decode("utf-8", "replace")
                                                for a, b in edges]}

    def scan(texts: pa.Array) -> pa.Array:
        taken = np.unpackbits(shared.value).astype(bool)
        return pa.array([runs(t, taken) for t in texts.cast(pa.binary()).to_pylist()], arrow)

    return map_column(docs, "text", "found", kind, scan).select("id", "found.*")


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                  window: int = 13) -> DataFrame:
    """(id, n_words, n_hit, items) for every row of `docs`.

    n_hit counts the words inside any occurrence of a window of `window` consecutive words of an
    item; items is the sorted array of the items with such windows. NULL and empty texts have no
    words. Items without words are never found. Each row is measured for itself, also where ids are
    NULL or repeated.
    """
    windows = stored(item_windows(benchmark, item_col, item_text_col, window), "item-windows")
    passes, sizes = shingle_filter(windows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = stored(benchmark_runs(texts, passes, sizes or [SHINGLE]).withColumn(
        "row", F.monotonically_increasing_id()), "runs")
    doc_runs = found.select("row", F.explode("runs").alias("run"))
    runs = stored(doc_runs.groupBy("run").agg(F.count("*").alias("copies")), "distinct-runs")

    words = runs.select("run", "copies", F.split("run", " ").alias("in_run"))
    size = F.explode(F.lit(sizes or [SHINGLE])).alias("size")
    tokens = words.select("*", size).filter(F.size("in_run") >= F.col("size")).select(
        "run", "copies", "in_run", F.inline(shingles("in_run", F.col("size"))))
    counts = tokens.groupBy("shingle").agg(F.sum("copies").alias("n"))

    distinct = windows.select("words").distinct()
    own = distinct.select("words", F.inline(shingles("words", F.least(F.size("words"),
                                                                      F.lit(SHINGLE)))))
    rarest = own.join(counts, "shingle", "left").groupBy("words").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "at")).alias("first"))
    prefixes = rarest.filter("first.n > 0").select(
        "words", F.col("first.shingle").alias("shingle"), F.col("first.at").alias("offset"))

    start, length = F.col("at") - F.col("offset"), F.size("words")
    fits = (start >= 0) & (start + length <= F.size("in_run"))
    same = F.slice("in_run", F.when(fits, start + 1).otherwise(1), length) == F.col("words")
    hits = stored(tokens.join(prefixes, "shingle").filter(fits & same).select(
        "run", "words", start.alias("start")), "window-hits")

    covered = hits.select("run", F.explode(F.sequence("start", F.col("start") + length - 1))
                          .alias("word")).distinct()
    by_run = covered.groupBy("run").agg(F.count("*").alias("n_hit"))
    run_items = hits.select("run", "words").join(windows, "words").select("run", "item_id").distinct()
    n_hit = doc_runs.join(by_run, "run").groupBy("row").agg(F.sum("n_hit").alias("n_hit"))
    items = doc_runs.join(run_items, "run").groupBy("row").agg(
        F.sort_array(F.collect_set("item_id")).alias("items"))
    none = F.array().cast(ArrayType(benchmark.schema[item_col].dataType))
    return (found.select("row", "id", "n_words").join(n_hit, "row", "left").join(items, "row", "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", none).alias("items")))


def is_contaminated(share: int = 20):
    """At least one word in `share` lies in a benchmark passage."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))
