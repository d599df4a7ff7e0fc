import hashlib
from collections import defaultdict

from tickforge.llm import exactdedup, linededup

SCHEMA = "doc_id long, text string, id string, keep_id int"


def _brute(rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[(text or "").encode().lower()].append(i)
    out = []
    for ids in groups.values():
        keep = max((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep) for i in ids]
    return sorted(out, key=str)


def test_exact_duplicates_of_odd_rows(spark):
    long = "Ä long text " * 20_000
    texts = [None, "", "A b", "a B", "ÄB", "äb", "Äb", long, long + "x", long.replace("l", "L"), "a c"]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(3, "a B", "x", 1), (None, "a b", "", 2),
                                                            (None, "only", "", 2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, exactdedup.exact_duplicates(docs).collect()), key=str)
    assert got == _brute(rows)
    digest = lambda t: hashlib.sha256((t or "").encode().lower()).hexdigest()
    found = exactdedup.exact_duplicates(docs, digest_col="digest").select("doc_id", "digest").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(r[0], digest(r[1])) for r in rows], key=str)
    assert exactdedup.exact_duplicates(docs.limit(0)).count() == 0


def test_exact_duplicates_equal_brute_force_on_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    got = sorted(map(tuple, exactdedup.exact_duplicates(docs).collect()), key=str)
    assert got == _brute(docs.select("doc_id", "text").collect())
    text = docs.filter("doc_id = 7").select("text", exactdedup.normalised()).first()
    assert hashlib.sha256(text[1].encode()).digest() == hashlib.sha256(
        text[0].encode().lower()).digest()


def test_recurring_templates_are_dropped_but_for_their_first_document(spark):
    page = "Seen {} times by {} readers since the start"
    rows = [(i, f"own words of document {chr(97 + i) * 3} only\n" + page.format(i, 7 * i)
             + "\nshort line\nThe very same closing line of text", "x", 1) for i in range(1, 7)]
    rows += [(20, None, "x", 1), (21, "", "x", 1), (22, "own " * 90_000, "x", 1),
             (None, rows[0][1], "n", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = linededup.drop_recurring_lines(docs, min_tokens=5)
    assert out.columns == [*docs.columns, "dropped_lines"]
    got = {r.doc_id: r for r in out.collect()}
    assert len(got) == 10 and got[1].text == rows[0][1] and got[None].text == rows[0][1]
    assert got[20].text is None and got[21].text == "" and got[22].text == rows[8][1]
    for i in range(2, 7):
        assert "since the start" not in got[i].text and "closing" not in got[i].text
        assert "short line" in got[i].text and got[i].dropped_lines >= 2
    assert linededup.drop_recurring_lines(docs.limit(0)).count() == 0


def test_variable_fields_without_digits_are_generalised(spark):
    names = ["ann", "bob", "cid", "dee", "eve"]
    rows = [(i, f"Posted in news by {n} on the front page", "", 0) for i, n in enumerate(names)]
    rows.append((9, "Posted in news about quite another sort of thing", "", 0))
    out = linededup.drop_recurring_lines(spark.createDataFrame(rows, SCHEMA))
    assert {r.doc_id: r.dropped_lines for r in out.collect()} == {0: 0, 1: 1, 2: 1, 3: 1, 4: 1, 9: 0}


def test_lines_in_few_documents_stay(spark):
    rows = [(1, "a line that two documents share", "", 0), (2, "a line that two documents share", "", 0)]
    out = linededup.drop_recurring_lines(spark.createDataFrame(rows * 2, SCHEMA))
    assert out.filter("dropped_lines > 0").count() == 0 and out.count() == 4


def _dropped(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r.dropped_lines for r in linededup.drop_recurring_lines(docs, **options).collect()}


def test_white_space_does_not_hide_copies(spark):
    texts = ["one closing line of a page", "one\tclosing\tline\tof\ta\tpage", "one  closing line of \t a page\r",
             "another line of some other text"]
    assert _dropped(spark, texts) == {0: 0, 1: 1, 2: 1, 3: 0}


def test_prose_that_only_begins_alike_stays(spark):
    assert set(_dropped(spark, [f"I went to the {place}" for place in ["shop", "park", "zoo"]]).values()) == {0}


def test_long_passages_recur_from_two_documents_on(spark):
    passage = " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    changed = passage.replace("wab", "other")
    texts = [f"own first line\n{passage}", f"{passage}\nown last line of text", " ".join(passage.split()[:40]),
             " ".join(passage.split()[:40])]
    assert _dropped(spark, texts) == {0: 0, 1: 1, 2: 0, 3: 0}
    assert _dropped(spark, [passage, changed]) == {0: 0, 1: 0}


def test_documents_of_many_recurring_lines(spark):
    page = "\n".join(f"recurring line of {chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)} words here"
                     for i in range(9000))
    assert _dropped(spark, [page, page + "\nand a last line", page])[1] == 9000
