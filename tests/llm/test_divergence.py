import math
import re

import numpy as np
import pytest

from tickforge.llm import divergence, queries


def _brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = set()
    for i, w in enumerate(windows):
        if windows.count(w) > 1:
            repeated |= {i, i + 1, i + 2}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    twice = sum(x in lines[:i] for i, x in enumerate(lines))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), twice,
            len(repeated), failed)


def test_distance():
    assert divergence.distance([0.5, 0.5], [0.5, 0.5]) == 0
    assert divergence.distance([1, 0], [0, 1]) == 1
    p, q = [0.5, 0.5, 0], [0.25, 0.25, 0.5]
    m = [(a + b) / 2 for a, b in zip(p, q)]
    kl = lambda x: sum(a * math.log2(a / b) for a, b in zip(x, m) if a)
    assert divergence.distance(p, q) == pytest.approx(math.sqrt((kl(p) + kl(q)) / 2))


def test_repeated_words_of_odd_sequences():
    rng = np.random.default_rng(5)
    for n in [0, 1, 2, 3, 4, 5, 40, 200]:
        words = [b"abc"[i:i + 1] for i in rng.integers(0, 3, n)]
        assert divergence.repeated_words(words) == _brute(b" ".join(words).decode())[4]


def test_odd_rows(spark):
    prose = "the cat and the dog of a house ran to it, and then. " * 3
    texts = [None, "", " \n\t", "é   漢字\x0b#\n#\n #\n", "a\n\na\nb\na", prose, "x " * 30_000,
             " wide space", "<P> | $5 & 100%"]
    rows = [(i, t, "en", "x") for i, t in enumerate(texts)] + [(5, prose, "en", "x"), (None, prose, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string")
    out = divergence.quality_rules(docs)
    got = out.select("text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                     "base_failed", "kept").collect()
    assert len(got) == len(rows) and len(set(out.columns)) == len(out.columns)
    for r in got:
        if (r.text or "").startswith("x "):
            assert tuple(r)[1:] == (30_000, 30_000, 0, 0, 30_000, True, False)
            continue
        assert tuple(r)[1:7] == _brute(r.text)
        assert not (r.base_failed and r.kept)
    assert divergence.quality_rules(docs.limit(0)).count() == 0


def test_junk_diverges_from_its_language(spark):
    rng = np.random.default_rng(1)
    vocabulary = ["the", "of", "and", "to", "in", "is"] + [f"word{chr(97 + i)}" for i in range(26)]
    text = lambda: " ".join(rng.choice(vocabulary, 150)) + "."
    odd = lambda: " | ".join(f"Zq{rng.integers(1 << 40)}" for _ in range(150))
    rows = [(i, text(), "en") for i in range(60)] + [(99, odd(), "en"), (100, text().upper() + "!", "en")]
    out = divergence.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r.doc_id for r in out.filter("NOT kept").collect()} == {99, 100}


def test_whole_table_query(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = queries.rule_checked_documents(spark, root)
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    got = out.collect()
    assert sorted(r.doc_id for r in got) == sorted(docs)
    for r in got:
        if len(docs[r.doc_id] or "") < 5000:  # the comparison is quadratic
            assert tuple(r)[1:7] == _brute(docs[r.doc_id])
    good = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    passed = [good[r.doc_id] for r in got if r.doc_id in good and r.kept]
    failed = [good[r.doc_id] for r in got if r.doc_id in good and not r.kept and not r.base_failed]
    assert np.mean(passed) > 0.98 and np.mean(failed) < 0.1
