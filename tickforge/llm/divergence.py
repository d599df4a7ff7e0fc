"""Quality rules: how far a text's characters and common words diverge from its language's.

References are counted over all documents of a language. Each text's histograms are compared with
them by Jensen-Shannon distance: 0 for equal shares, 1 for nothing in common.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.common import stored
from tickforge.llm.wordcounts import word_counts

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
# Character classes by a character's first byte in UTF-8: small and capital letters, digits, sentence
# marks, other ASCII, and characters of two, three and four bytes. The rest is white space and
# bytes inside a character.
CLASSES = [range(97, 123), range(65, 91), range(48, 58), b".,;:!?'\"()-",
           sorted(set(range(33, 127)) - set(b".,;:!?'\"()-") - {c for c in range(128) if chr(c).isalnum()}),
           range(0xC0, 0xE0), range(0xE0, 0xF0), range(0xF0, 0x100)]
PROFILE = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "class_distance double, word_distance double")


@dataclass
class Reference:
    """Shares of the character classes and of the common words in a language."""

    classes: np.ndarray
    words: dict[bytes, float]


def class_counts(text: bytes) -> np.ndarray:
    """Characters of each class."""
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return np.array([count[list(c)].sum() for c in CLASSES])


def _part(p: np.ndarray, q: np.ndarray) -> float:
    """What p adds to twice the Jensen-Shannon divergence of p and q, in bits."""
    held = p > 0
    return float((p[held] * np.log2(2 * p[held] / (p[held] + q[held]))).sum())


def distance(p, q) -> float:
    """Jensen-Shannon distance of two histograms of shares, from 0 to 1."""
    p, q = np.asarray(p, float), np.asarray(q, float)
    return min(1.0, max(0.0, (_part(p, q) + _part(q, p)) / 2)) ** 0.5


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a window of `width` words which the text holds more than once."""
    if len(words) <= width:
        return 0
    ids = {}
    key = at = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    for i in range(1, width):  # windows are numbered anew at each step, so keys never overflow
        key = np.unique(key[:-1], return_inverse=True)[1] * len(ids) + at[i:]
    _, window, times = np.unique(key, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[window] > 1)
    covered = np.zeros(len(words), bool)
    for i in range(width):
        covered[starts + i] = True
    return int(covered.sum())


def profile(text: bytes, reference: Reference) -> tuple:
    """The values of `PROFILE` for one text; distances are NULL without words or a reference."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    characters = int(count.sum() - count[0x80:0xC0].sum() - count[list(SPACES)].sum())
    measured = (len(words), characters, int(count[list(SYMBOLS)].sum()), len(lines) - len(set(lines)),
                repeated_words(words))
    if not words or reference is None:
        return *measured, None, None
    classes = class_counts(text) / max(1, characters)
    found = Counter(text.lower().split())
    own = np.array([found[w] for w in reference.words]) / len(words)
    common = np.array(list(reference.words.values()))
    return (*measured, distance(classes, reference.classes),
            distance([*own, max(0.0, 1 - own.sum())], [*common, max(0.0, 1 - common.sum())]))


def references(docs: DataFrame, text_col: str, lang_col: str, common: float) -> dict[str, Reference]:
    """The reference of each language, and under None that of all documents together.

    Common words make up at least the share `common` of a language's words, and a language with a
    smaller share of all words than that has no reference of its own. So at most 1 / common
    languages and words each can come to the driver, however large the corpus is.
    """
    docs = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    counts = word_counts(docs, ["lang"], "text", lambda text: text.lower().split())
    counts = stored(counts.groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    every = counts.groupBy("word").agg(F.sum("n").alias("n")).select(
        F.lit(None).cast("string").alias("lang"), "word", "n")
    total = counts.agg(F.sum("n")).first()[0] or 0
    own = counts.filter("lang IS NOT NULL").groupBy("lang").agg(F.sum("n").alias("total")).filter(
        F.col("total") >= common * total)
    shares = counts.join(own, "lang").unionByName(every.withColumn("total", F.lit(total).cast("long")))
    shares = shares.filter(F.col("n") >= common * F.col("total"))
    words = {}
    for r in shares.orderBy("lang", F.desc("n"), "word").collect():
        words.setdefault(r.lang, {})[r.word.encode()] = r.n / r.total

    @F.pandas_udf("array<long>")
    def classed(texts: pd.Series) -> pd.Series:
        return pd.Series([class_counts(t) for t in texts])

    kept = F.when(F.col("lang").isin([lang for lang in words if lang is not None]), F.col("lang"))
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    seen = docs.select(kept.alias("lang"), classed(text).alias("c"))
    sums = [F.sum(F.col("c")[i]).alias(f"c{i}") for i in range(len(CLASSES))]
    classes = {r[0]: np.array(r[1:], float) for r in seen.groupBy("lang").agg(*sums).collect()}
    classes[None] = sum(classes.values(), np.zeros(len(CLASSES)))
    return {lang: Reference(classes[lang] / max(1.0, classes[lang].sum()), found)
            for lang, found in words.items()}


def quality_rules(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  common: float = 0.001, min_words: int = 50, max_repeated: int = 50,
                  compared_words: int = 100, max_class_distance: float = 0.25,
                  max_word_distance: float = 0.42) -> DataFrame:
    """`docs` with the measures of `PROFILE`, `base_failed` and `kept`, replacing their namesakes.

    A text fails the base rules with fewer than `min_words` words, or with more than `max_repeated`
    percent of them in repeated windows of three. It is kept if it passes them and diverges from its language
    by no more than both distances. Its words are compared from `compared_words` words on, as
    shares in short texts are mostly chance. Documents of rare or missing languages are compared with
    all documents together. NULL texts count as empty, and fail; repeated rows come back alike.
    """
    known = references(docs, text_col, lang_col, common)

    @F.pandas_udf(PROFILE)
    def profiled(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        rows = [profile(t, known.get(lang, known.get(None))) for t, lang in zip(texts, langs)]
        out = pd.DataFrame(rows, columns=[c.split()[0] for c in PROFILE.split(", ")])
        return out.astype({"class_distance": float, "word_distance": float})

    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    out = docs.withColumn("_profile", profiled(text, F.col(lang_col).cast("string")))
    names = [c.split()[0] for c in PROFILE.split(", ")]
    out = out.withColumns({c: F.col("_profile")[c] for c in names}).drop("_profile")
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    near = (F.col("class_distance") <= max_class_distance) & (
        (F.col("n_words") < compared_words) | (F.col("word_distance") <= max_word_distance))
    return out.withColumns({"base_failed": failed, "kept": ~failed & F.coalesce(near, F.lit(True))})
