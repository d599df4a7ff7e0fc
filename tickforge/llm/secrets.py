"""Secrets in text: fixed rules, and random-looking strings told apart by character Markov models.

One pass over the texts keeps the rules' matches and all other long unbroken strings. Models of
character pairs are counted from labelled samples, one for each alphabet of random strings and each
kind of ordinary identifier. A string is reported if its log-likelihood ratio, between the best random
and the best ordinary model, favours the random one.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from tickforge.llm.common import ROWS_AT_ONCE, map_column, stored

# Kind, pattern, measured group and least length of it. Order settles ties between kinds.
RULES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
)
HINTS = {"assign": ("passw", "secret", "token", "api"), "access": ("akia",)}
LONG_HEX = re.compile(r"[0-9a-f]{16,}")  # finds the same hex matches without visiting short ones
UNBROKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
BACKOFF = 5.0
LOWER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"
UPPER = LOWER.upper()
# What the characters of keys and tokens are drawn from.
RANDOM_ALPHABETS = (LOWER, UPPER, LOWER + DIGITS, UPPER + DIGITS, LOWER + UPPER, LOWER + UPPER + DIGITS,
                    LOWER + UPPER + DIGITS + "+/", LOWER + UPPER + DIGITS + "-_")
RANDOM_STRINGS, RANDOM_LENGTH = 2000, 40
LONG_BYTES = re.compile(UNBROKEN.pattern.encode())
CHUNK = 1 << 20
SPAN = StructType().add("kind", StringType()).add("start", IntegerType()).add(
    "end", IntegerType()).add("value", StringType())
ARROW_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                        ("value", pa.string())])


def rule_spans(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, secret) of every match of the rules, by start, then rule."""
    lower, found = text.lower(), []
    for order, (kind, pattern, group, least) in enumerate(RULES):
        if not any(h in lower for h in HINTS.get(kind, ("",))):
            continue
        for m in (LONG_HEX if kind == "hex" else pattern).finditer(text):
            if len(m[group]) >= least:
                found.append((m.start(), order, kind, m.end(), m[group]))
    return [(kind, start, end, value) for start, _, kind, end, value in sorted(found)]


def long_strings(text: str, taken: list[tuple]) -> list[tuple[str, int, int, str]]:
    """Unbroken strings outside the spans already taken."""
    return [("random", m.start(), m.end(), m[0]) for m in UNBROKEN.finditer(text)
            if not any(s < m.end() and m.start() < e for _, s, e, _ in taken)]


def candidate_spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, base, others): the rules' spans of each text, and the strings that models must judge."""
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for raw in texts.cast(pa.binary()).to_pylist():
            text = (raw or b"").decode("utf-8", "surrogateescape")
            base = rule_spans(text)
            rows.append({n: [dict(zip(SPAN.names, s)) for s in spans] for n, spans in
                         (("base", base), ("others", long_strings(text, base)))})
        return pa.array(rows, pa.struct([("base", pa.list_(ARROW_SPAN)),
                                         ("others", pa.list_(ARROW_SPAN))]))

    kind = StructType().add("base", ArrayType(SPAN)).add("others", ArrayType(SPAN))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_column(rows, "text", "spans", kind, scan).select("id", "spans.*")


def random_samples(spark: SparkSession) -> DataFrame:
    """(value, style, random, n): strings drawn evenly from each of the usual alphabets of keys."""
    letters = F.element_at(F.array(*map(F.lit, RANDOM_ALPHABETS)), F.col("alphabet") + 1)
    drawn = lambda i: F.substring(letters, F.pmod(F.xxhash64("id", "alphabet", i), F.length(letters))
                                  .cast("int") + 1, F.lit(1))
    value = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(RANDOM_LENGTH)), drawn), "")
    alphabet = F.explode(F.sequence(F.lit(0), F.lit(len(RANDOM_ALPHABETS) - 1))).alias("alphabet")
    return spark.range(RANDOM_STRINGS).select("id", alphabet).select(
        value.alias("value"), F.concat(F.lit("random "), F.col("alphabet")).alias("style"),
        F.lit(True).alias("random"), F.lit(1).cast("long").alias("n"))


def joined_words(docs: DataFrame, text_col: str) -> DataFrame:
    """(value, n): pairs of characters in all texts, with their words joined as in identifiers and paths.

    Long unbroken strings are left out: they are what the models must judge. Pairs are added up within
    each task, so no more than a table of them leaves it.
    """
    def count(batches):
        table = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                texts = batch.column(0).slice(at, ROWS_AT_ONCE).to_pylist()
                prose = LONG_BYTES.sub(b" ", b"\n".join(t or b"" for t in texts))
                snake = prose.replace(b" ", b"_")
                for form in (snake, snake.upper(), prose.replace(b" ", b"/"), prose.replace(b" ", b"-"),
                             prose.title().replace(b" ", b"")):
                    for i in range(0, len(form), CHUNK):
                        codes = np.frombuffer(form[i:i + CHUNK + 1], np.uint8).astype(np.int64)
                        table += np.bincount(codes[:-1] * 256 + codes[1:], minlength=1 << 16)
        pairs = [int(p) for p in np.flatnonzero(table) if p < 1 << 15 and p % 256 < 128]
        yield pa.RecordBatch.from_arrays([pa.array([chr(p // 256) + chr(p % 256) for p in pairs], pa.string()),
                                          pa.array(table[pairs], pa.int64())], names=["value", "n"])

    return docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "value string, n long")


def identifier_samples(docs: DataFrame, text_col: str) -> DataFrame:
    """(value, style, random, n): the corpus's own words, and names that programmers gave.

    The names are those of Spark's functions and settings, with the words that describe the settings.
    """
    spark = docs.sparkSession
    described = F.split(F.concat_ws(" ", "key", "meaning"), "[^A-Za-z0-9/_.-]+")
    names = spark.sql("SHOW FUNCTIONS").select(F.col("function").alias("word")).unionByName(
        spark.sql("SET -v").select(F.explode(described).alias("word")))
    word = F.col("word")
    joined = F.concat(word, F.lit("_"), word, F.initcap(word), F.lit("/"), word, F.lit("-"), word)
    shouted = F.concat(F.upper(word), F.lit("_"), F.upper(word))
    names = names.select(F.explode(F.array(joined, shouted)).alias("value"), F.lit("names").alias("style"),
                         F.lit(False).alias("random"), F.lit(1).cast("long").alias("n"))
    return names.unionByName(joined_words(docs, text_col).select(
        "value", F.lit("words").alias("style"), F.lit(False).alias("random"), "n"))


def train_character_models(samples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log-probabilities of each character pair by model, and which models are of random strings.

    `samples` are rows of (value, style, random, n); each style makes a model, and a value counts n
    times. Pairs are counted in Spark; only their table, of a size that the alphabet bounds for each
    style, reaches the driver.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("value") - 1),
                        lambda i: F.substring(F.col("value"), i, F.lit(2)))
    counts = samples.filter(F.length("value") > 1).select(
        "style", "random", "n", F.explode(pairs).alias("pair")).groupBy("style", "random", "pair").agg(
        F.sum("n").alias("n")).filter(F.col("pair").rlike("^[A-Za-z0-9+/_=.-]{2}$")).collect()
    styles = sorted({(r.random, r.style) for r in counts})
    table = np.zeros((len(styles), len(ALPHABET), len(ALPHABET)))
    for r in counts:
        table[styles.index((r.random, r.style)), ALPHABET.index(r.pair[0]), ALPHABET.index(r.pair[1])] = r.n
    single = table.sum(axis=1, keepdims=True) + 0.5  # rare pairs lean on how common the second is
    single /= single.sum(axis=2, keepdims=True)
    logs = np.log((table + BACKOFF * single) / (table.sum(axis=2, keepdims=True) + BACKOFF))
    return logs, np.array([random for random, _ in styles], bool)


def favours_random(value: str, logs: np.ndarray, random: np.ndarray, margin: float) -> bool:
    """Whether the log-likelihood ratio for each character pair, on average, exceeds the margin."""
    at = [i for i in map(ALPHABET.find, value) if i >= 0]
    if len(at) < 2 or random.all() or not random.any():
        return False
    likely = logs[:, at[:-1], at[1:]].mean(axis=1)
    return float(likely[random].max() - likely[~random].max()) > margin


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 samples: DataFrame = None, margin: float = 0.3) -> DataFrame:
    """(id, base, spans) for every row: the rules' spans, and all spans with the models' in them.

    Spans are structs of kind, start, end and value; positions count characters from 0, the end
    excluded. `samples` holds labelled strings as `train_character_models` takes them; by default
    they are those of `random_samples` and `identifier_samples`. A higher `margin` reports fewer
    strings. NULL and empty texts have no spans, and repeated rows are scanned each for itself.
    """
    found = stored(candidate_spans(docs, id_col, text_col), "candidate-spans")
    if samples is None:
        samples = random_samples(docs.sparkSession).unionByName(identifier_samples(docs, text_col))
    logs, random = train_character_models(samples)

    def judge(rows: pa.Array) -> pa.Array:
        return pa.array([[s for s in r or [] if favours_random(s["value"], logs, random, margin)]
                         for r in rows.to_pylist()], pa.list_(ARROW_SPAN))

    judged = map_column(found, "others", "added", ArrayType(SPAN), judge)
    rank = F.create_map(*[F.lit(x) for i, k in enumerate((*[r[0] for r in RULES], "random"))
                          for x in (k, i)])
    keyed = F.transform(F.concat("base", "added"), lambda s: F.struct(
        s["start"].alias("at"), rank[s["kind"]].alias("rank"), s.alias("span")))
    spans = F.transform(F.array_sort(keyed), lambda s: s["span"])
    return judged.select(F.col("id").alias(id_col), "base", spans.alias("spans"))
