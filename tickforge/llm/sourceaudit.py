"""Divergence audit: which terms and which other sources set a source apart within its language.

Terms are shuffled as 64-bit digests. Their texts are joined back only to test the digests in use for
collisions, and for the terms in the result. A digest whose smallest and greatest text differ is
split: its terms are counted again by their texts.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.llm.common import stored
from tickforge.llm.wordcounts import word_counts

SHARE_UNITS = 1_000_000_000
CELLS = 1 << 18
# Keeps letters, in lower case, and every byte of a non-ASCII character; all else separates terms.
TERM_BYTES = bytes(ord(chr(c).lower()) if chr(c).isalpha() or c > 127 else 32 for c in range(128)) + bytes(
    range(128, 256))


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and non-ASCII characters, with A-Z in lower case."""
    return text.translate(TERM_BYTES).split()


def _share(count: str, total: str, kept: str) -> Column:
    """A term's smoothed share of all counts, in whole units from 1 on."""
    share = "1 + ({} * ({} + 1)) DIV greatest({total} + {kept}, 1)".format
    exact = share(f"CAST({SHARE_UNITS} AS DECIMAL(10, 0))", f"CAST({count} AS DECIMAL(20, 0))",
                  total=total, kept=kept)
    # Products of counts up to here fit in a long, which divides many times faster.
    return F.expr(f"IF({count} < {(1 << 62) // SHARE_UNITS}, "
                  f"{share(f'{SHARE_UNITS}L', count, total=total, kept=kept)}, {exact})")


def kept_terms(counts: DataFrame, min_docs: int, *term: str) -> DataFrame:
    """(lang, source, term, n, lang_n, first) of terms in at least `min_docs` documents of a language.

    `first` is 1 in one row of each term of a language, else 0.
    """
    same = Window.partitionBy("lang", *term)
    # The mappers have added up their own counts, and all keys of a term meet in one place.
    rows = counts.repartition("lang", *term).groupBy("lang", *term, "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    rows = rows.withColumns({
        "lang_docs": F.sum("docs").over(same), "lang_n": F.sum("n").over(same),
        "first": (F.min("source").over(same) == F.col("source")).cast("int")})
    return rows.filter(F.col("lang_docs") >= min_docs).drop("docs", "lang_docs")


def _pair_sums(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Divergence of every two sources over some terms, as two numbers that can't overflow."""
    sources = rows[rows.n == 0].drop_duplicates("code")
    codes = np.sort(sources.code.to_numpy())
    held = rows[rows.n > 0]
    lines = held.groupby(["digest", "text"], dropna=False, sort=False).ngroup().to_numpy()
    shares = np.tile(sources.set_index("code").share[codes].to_numpy(), (lines.max(initial=-1) + 1, 1))
    shares[lines, np.searchsorted(codes, held.code.to_numpy())] = held.share.to_numpy()
    out = []
    for at, code in enumerate(codes):
        gap = shares[:, at:at + 1] - shares
        value = gap * gap // shares
        out.append(pd.DataFrame({"lang": key[0], "code": code, "other": codes,
                                 "high": (value >> 32).sum(axis=0),
                                 "low": (value & 0xFFFFFFFF).sum(axis=0)}))
    return pd.concat(out)


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                      source_col: str = "source", min_docs: int = 3, top_terms: int = 200,
                      digest: Callable[[str], Column] = F.xxhash64) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source apart within its language.

    A source's share of a term is p = 1 + floor(1e9 * (count + 1) / (N + V)), over the V terms that at
    least `min_docs` documents of the language hold and their N occurrences in the source. The
    divergence of p from another share q is floor((p - q)^2 / q). Part `pair` adds it up over all V
    terms against every other source of the language. Part `term` lists the `top_terms` terms that the
    source uses more than its language, by their divergence from the language's share. Ranks
    start from 1, by value and then item. NULL texts, languages and sources count as empty ones; a
    source without terms has its pairs; repeated rows count as often as they occur.
    """
    plain = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    docs = docs.select(plain(lang_col).alias("lang"), plain(source_col).alias("source"),
                       F.col(text_col).alias("text"))
    counts = stored(word_counts(docs, ["lang", "source"], "text", terms), "term-counts")
    counts = counts.withColumn("digest", digest("word"))

    kept = stored(kept_terms(counts, min_docs, "digest"), "kept-digests")
    used = counts.filter("named").select("digest", "word").join(
        kept.filter("first = 1").select("digest").distinct(), "digest", "left_semi")
    texts = stored(used.groupBy("digest").agg(F.min("word").alias("text"), F.max("word").alias("last")),
                   "digest-texts")
    shared = stored(texts.filter("text != last").select("digest"), "shared-digests")
    split = kept_terms(counts.join(shared, "digest", "left_semi"), min_docs, "digest", "word")
    kept = kept.join(shared, "digest", "left_anti").withColumn("text", F.lit(None).cast("string"))
    kept = stored(kept.unionByName(split.withColumnRenamed("word", "text")), "kept-terms")

    sums = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.sum("first").alias("first"))
    lang = Window.partitionBy("lang")
    groups = docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left")
    groups = stored(groups.select(
        "lang", "source", F.coalesce("n", F.lit(0)).alias("total"),
        F.coalesce(F.sum("n").over(lang), F.lit(0)).alias("lang_total"),
        F.coalesce(F.sum("first").over(lang), F.lit(0)).alias("kept"),
        F.count("*").over(lang).alias("sources"),
        F.row_number().over(lang.orderBy("source")).alias("code")), "term-groups")
    shares = kept.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total", "kept"))
    return _terms(shares, texts, top_terms).unionByName(_pairs(shares, groups))


def _terms(shares: DataFrame, texts: DataFrame, top: int) -> DataFrame:
    """The terms that each source uses more than its language."""
    usual = _share("lang_n", "lang_total", "kept")
    own = shares.withColumn("usual", usual).filter("share > usual")
    own = own.withColumn("value", F.expr("(share - usual) * (share - usual) DIV usual"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    first = own.withColumn("rank", F.rank().over(order)).filter(F.col("rank") <= top).select(
        "lang", "source", "digest", "value", F.col("text").alias("own_text"))
    named = first.join(texts, "digest").withColumn("item", F.coalesce("own_text", "text"))
    ranked = named.withColumn("rank", F.row_number().over(order.orderBy(F.desc("value"), "item")))
    return ranked.filter(F.col("rank") <= top).select(
        "lang", "source", F.lit("term").alias("part"), "item", "value", "rank")


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Every source against every other one of its language.

    Terms are dealt into bins of bounded size; each holds a line for every source, so that terms a
    source lacks count with the share of an absent term.
    """
    bins = F.expr(f"1 + kept * sources DIV {CELLS}")
    columns = ["lang", "bin", "digest", "text", "code", "n", "share"]
    lines = shares.withColumn("bin", F.pmod("digest", bins)).select(columns)
    absent = groups.select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), bins - 1)).alias("bin"),
        F.lit(0).cast("long").alias("digest"), F.lit(None).cast("string").alias("text"), "code",
        F.lit(0).cast("long").alias("n"), _share("0", "total", "kept").alias("share"))
    sums = lines.unionByName(absent).groupBy("lang", "bin").applyInPandas(
        _pair_sums, "lang string, code int, other int, high long, low long")
    sums = sums.groupBy("lang", "code", "other").agg(
        (F.sum(F.col("high").cast("decimal(28,0)")) * F.lit(1 << 32).cast("decimal(10,0)")
         + F.sum(F.col("low").cast("decimal(28,0)"))).cast("long").alias("value"))
    name = lambda code, source: groups.select("lang", F.col("code").alias(code), F.col("source").alias(source))
    named = sums.filter("code != other").join(name("code", "source"), ["lang", "code"]).join(
        name("other", "item"), ["lang", "other"])
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return named.select("lang", "source", F.lit("pair").alias("part"), "item", "value",
                        F.row_number().over(order).alias("rank"))
