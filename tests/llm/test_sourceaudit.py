import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tickforge.llm import queries, sourceaudit


def _brute(rows, min_docs=3, top=200):
    """The audit of (text, lang, source) rows with Python's own integers."""
    count, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in
                 re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        sources[lang].add(source)
        count[lang, source].update(found)
        docs[lang].update(set(found))
    out = []
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        whole = {t: sum(count[lang, s][t] for s in names) for t in kept}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        p, q = {s: shares(count[lang, s]) for s in names}, shares(whole)
        far = lambda a, b: (a - b) ** 2 // b
        for s in names:
            pair = [(sum(far(p[s][t], p[o][t]) for t in kept), o) for o in names if o != s]
            term = [(far(p[s][t], q[t]), t) for t in kept if count[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", pair), ("term", term)):
                items = sorted(items, key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, i) for i, (value, item) in enumerate(items, 1)
                        if part == "pair" or i <= top]
    return sorted(out)


ROWS = [("The cat, the DOG! état", "en", "a"), ("the cat ÉTAT état", "en", "b"), ("the dog cat", "en", "b"),
        ("the the the", "en", None), (None, "en", "c"), ("dog dog dog état 漢字", "en", "a"), ("", "xx", "a"),
        ("solo", None, "z"), ("lone", "fr", "only"), ("the cat", "en", "a"), ("the cat", "en", "a")]


@pytest.mark.parametrize("digest", [F.xxhash64, lambda c: F.length(c).cast("long"), lambda c: F.lit(7).cast("long")])
def test_equals_whole_numbers_even_when_digests_collide(spark, digest):
    docs = spark.createDataFrame(ROWS, "text string, lang string, source string").withColumn("n", F.lit(1))
    got = sourceaudit.source_divergence(docs, digest=digest).collect()
    assert sorted(map(tuple, got)) == _brute(ROWS)
    few = sourceaudit.source_divergence(docs, digest=digest, min_docs=1, top_terms=2).collect()
    assert sorted(map(tuple, few)) == _brute(ROWS, 1, 2)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert sourceaudit.source_divergence(docs).count() == 0


def test_many_bins_add_up(spark, monkeypatch):
    monkeypatch.setattr(sourceaudit, "CELLS", 4)
    docs = spark.createDataFrame(ROWS, "text string, lang string, source string")
    assert sorted(map(tuple, sourceaudit.source_divergence(docs, min_docs=1).collect())) == _brute(ROWS, 1)


def test_whole_table_query(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = spark.read.parquet(f"{root}/documents.parquet").select("text", "lang", "source").collect()
    got = queries.source_divergence(spark, root)
    assert got.dtypes == [("lang", "string"), ("source", "string"), ("part", "string"), ("item", "string"),
                          ("value", "bigint"), ("rank", "int")]
    assert sorted(map(tuple, got.collect())) == _brute(rows)


def test_shares_of_huge_counts_are_exact(spark):
    rows = [(n, 3 * n + 7, 11) for n in [0, 5, 4_611_686_017, 4_611_686_018, 4_611_686_019, 10**15 + 1]]
    df = spark.createDataFrame(rows, "n long, total long, kept long")
    got = df.select("n", "total", "kept", sourceaudit._share("n", "total", "kept")).collect()
    assert all(share == 1 + 10**9 * (n + 1) // (total + kept) for n, total, kept, share in got)
