import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickforge.llm import infill, queries

SCHEMA = "doc_id long, text string, form int, output string"


def _brute(doc_id, text):
    """One example cut by plain slicing."""
    text = text or ""
    h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(h[8 * i:8 * i + 8], 16) for i in range(4))
    n = len(text)
    i, j = sorted((a % (n + 1), b % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= 90:
        return n, "plain", None, None, text
    p, m, s = text[:i], text[i:j], text[j:]
    if d % 100 < 20:
        return n, "spm", i, j - i, f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", i, j - i, f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("n", [0, 1, 15, 16, 17, 255, 256, 257, 5000])
def test_skip_list_finds_every_rank(n):
    widths = np.random.default_rng(n).integers(1, 9, n)
    units = infill.SkipList(widths)
    sums = [0, *np.cumsum(widths).tolist()]
    assert [units.offset(r) for r in range(n + 1)] == sums


def test_units_cover_the_text():
    assert infill.unit_widths("ab cd  e", r"\S+\s*").tolist() == [3, 4, 1]
    assert infill.unit_widths("  ab. ", r"\w+").tolist() == [6]
    assert infill.unit_widths("...", r"\w+").tolist() == [3]


def test_examples_equal_plain_slicing(spark):
    texts = [None, "", "a", "<", "<P", "a <S> b", "é😀\n漢字 <<M", "P><S", "long é " * 50_000]
    rows = [(i, texts[i % len(texts)], 1, "x") for i in range(150)] + [(3, "<", 1, "x"), (None, "ab", 1, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = infill.infill(docs).withColumn("back", infill.restored(F.col("output"), F.col("form")))
    got = out.select("doc_id", "units", "form", "prefix_chars", "middle_chars", "output", "text", "back").collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert tuple(r)[1:6] == _brute(r.doc_id, r.text)
        assert r.back == (r.text or "")
    assert infill.infill(docs.limit(0)).count() == 0


def test_words_stay_whole(spark):
    docs = spark.createDataFrame([(i, "alpha beta gamma delta") for i in range(40)], "doc_id long, text string")
    out = infill.infill(docs, unit=r"\S+\s*").filter("form != 'plain'").collect()
    assert out and {r.prefix_chars for r in out} <= {0, 6, 11, 17, 22}
    assert {r.units for r in out} == {4}


def test_whole_table_query(spark, data_dir):
    root = f"{data_dir}/odd"
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = []
    for doc_id, text in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect():
        n, form, p, m, out = _brute(doc_id, text)
        want.append((doc_id, n, form, p, m, sha(out), sha(text or "")))
    got = [tuple(r) for r in queries.infill_examples(spark, root).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
