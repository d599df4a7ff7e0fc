"""Secrets, licences and the page archive. All credentials here are made up for the tests."""

import hashlib
import random
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from tickforge.llm import licenses, secrets, warc


def _plain(text):
    """The rules read off their definition, match by match."""
    out = []
    for order, (kind, pattern, group, least) in enumerate(secrets.RULES):
        out += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text)
                if len(m[group]) >= least]
    return [(k, s, e) for s, _, k, e in sorted(out)]


def test_rules_and_models_find_secrets_and_leave_words(spark):
    rng = random.Random(8)
    key = lambda n: "".join(rng.choices(secrets.ALPHABET[:62], k=n))
    texts = [f'é API_KEY = "{key(24)}" then' if i % 2 else f"see the incomprehensibilities and "
             f"counterrevolutionaries of year{i}" for i in range(60)]
    planted = key(40)
    texts += [None, "", "token:secret:abcdefghijklmn", "paſſword=abcdefghijkl AKIA" + "B2" * 9,
              "0123456789abcdef" * 2000, f"one {planted} two", "AKIAAKIA1 deadbeefdeadbeef",
              "password = '' token: short Secret=" + "x" * 12]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, base int")
    got = {r.doc_id: r for r in secrets.find_secrets(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert [(s.kind, s.start, s.end) for s in got[i].base] == _plain(text or "")
        assert [s for s in got[i].spans if s.kind != "random"] == got[i].base
    assert ("random", 4, 44) in [(s.kind, s.start, s.end) for s in got[65].spans]
    assert not any(got[i].spans for i in range(0, 60, 2))
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def _share_found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return secrets.find_secrets(docs).filter("size(spans) > 0").count() / len(texts)


def test_random_strings_of_every_alphabet_and_length_are_found(spark):
    rng, low = random.Random(3), {}
    texts, groups = [], []
    for letters in secrets.RANDOM_ALPHABETS:
        for size in (16, 20, 24, 32, 40):
            groups += [(letters, size)] * 100
            texts += ["the key " + "".join(rng.choices(letters, k=size)) + " was sent" for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id for r in secrets.find_secrets(docs).filter("size(spans) > 0").collect()}
    for i, group in enumerate(groups):
        low[group] = low.get(group, 0) + (i in found)
    assert {g: n for g, n in low.items() if n < 90} == {}


def test_ordinary_identifiers_are_left_alone(spark):
    words = """account balance customer order history payment invoice shipping address product catalog
        session manager request handler response builder network timeout default config parser message
        queue worker thread buffer stream reader writer index search result page template user profile
        image upload download service client server database table column value update delete""".split()
    rng, texts = random.Random(4), []
    for _ in range(100):
        w = rng.sample(words, 4)
        texts += ["_".join(w), w[0] + "".join(x.title() for x in w[1:]), "/".join(w), "-".join(w),
                  "_".join(w).upper(), "".join(w[:3])]
    assert _share_found(spark, texts) < 0.02


def test_archive_of_repeated_rows_and_ids(spark, tmp_folder):
    big, other = "b" * 2000, "o" * 3000
    rows = [(1, "u", big), (1, "u", big), (1, "v", other), (2, "w", other), (None, "n", big), (None, "n", "z"),
            (None, "n", "z")]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"),
                       f"{tmp_folder}/r")
    out = warc.read_archive(spark, f"{tmp_folder}/r").select(
        warc.record_reference("WARC-Record-ID").cast("long"), F.col("payload").cast("string"),
        warc.record_reference("WARC-Refers-To")).collect()
    assert sorted(map(tuple, out), key=str) == sorted(
        [(1, big, None), (1, big, None), (1, other, "2"), (2, other, None), (None, big, None),
         (None, "z", None), (None, "z", None)], key=str)
    assert spark.read.parquet(f"{tmp_folder}/r/payloads").count() == 3
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string, id int"),
                       f"{tmp_folder}/e")
    assert warc.read_archive(spark, f"{tmp_folder}/e").count() == 0


def test_archive_round_trip(spark, tmp_folder):
    big, small = "<p>é</p>" * 300, "<p>x</p>"
    rows = [(1, "u1", big), (2, "u2", big), (5, None, big), (3, "u\r\n3", small), (4, "u4", small),
            (6, "u6", None), (7, "u7", ""), (8, "u8", "long " * 100_000)]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"),
                       f"{tmp_folder}/a")
    records = warc.read_archive(spark, f"{tmp_folder}/a")
    out = records.select("payload", "header", warc.record_reference("WARC-Record-ID").alias("id"),
                         warc.header_field("WARC-Type").alias("type"), warc.record_bytes().alias("raw"),
                         warc.record_reference("WARC-Refers-To").alias("refers")).collect()
    assert {int(r.id): bytes(r.payload).decode() for r in out} == {i: t or "" for i, _, t in rows}
    assert {int(r.id): r.refers for r in out if r.type == "revisit"} == {1: "5", 2: "5"}
    for r in out:
        head, body = bytes(r.raw)[:-4].split(b"\r\n\r\n", 1)
        assert head + b"\r\n\r\n" == r.header.encode()
        assert int(re.search(rb"Content-Length: (\d+)", head)[1]) == len(body)
        assert hashlib.sha1(r.payload).hexdigest().encode() in head
    assert spark.read.parquet(f"{tmp_folder}/a/payloads").count() == 4
    bad = spark.createDataFrame([("0" * 64, b"x")], "digest string, payload binary")
    spark.createDataFrame([(1, "h", "0" * 64)], "id long, header string, digest string").write.parquet(
        f"{tmp_folder}/b/headers")
    bad.write.parquet(f"{tmp_folder}/b/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_archive(spark, f"{tmp_folder}/b").collect()


def test_licences_are_found_and_inherited(spark):
    rows = [("a/LICENSE", "Licensed under the Apache License, Version 2.0."), ("a/b/c/x.py", "code"),
            ("a/b/LICENSE", "Released under the MIT License."), ("a/y.py", None), ("z/y.py", ""),
            ("z/own.py", "text\nThis work is licensed under the GNU General Public License, version 3.\n"
                         + "more words follow here " * 20_000),
            ("z/talk.py", "a driving licence is not a software matter at all"), (None, "words"),
            ("z/nc.txt", "Licensed under CC BY-NC 4.0.\n" + "many other words " * 9)]
    files = spark.createDataFrame([(i, p, t, "x") for i, (p, t) in enumerate(rows)],
                                  "id long, path string, text string, licence string")
    got = {r.id: (r.licence, r.inherited_from) for r in licenses.licences(files, "id").collect()}
    assert got == {0: ("Apache-2.0", None), 1: ("MIT", "a/b/LICENSE"), 2: ("MIT", None),
                   3: ("Apache-2.0", "a/LICENSE"), 4: (None, None), 5: ("GPL-3.0", None),
                   6: (None, None), 7: (None, None), 8: ("CC-BY-NC-4.0", None)}
    assert licenses.licences(files.limit(0), "id").count() == 0


def test_whole_licence_texts_and_wrapped_headers(spark):
    wrap = lambda text, width, mark="": "\n".join(mark + x for x in textwrap.wrap(" ".join(text.split()), width))
    mit = "MIT License\n\nCopyright (c) 2020 A. Person\n\n" + wrap(licenses.MIT_TEXT, 70)
    gpl = wrap(licenses.GPL_HEADER.format(2), 50, " * ") + "\nint main() { return 0; }\n" * 300
    inside = "see the notes, released under the MIT License, and then " + "go on with the other matters " * 40
    rows = [("p/LICENSE", mit), ("p/src/a.c", "code"), ("q/terms.txt", mit), ("q/b.c", None), ("r/main.c", gpl),
            ("r/c.c", "code"), ("s/short.txt", "Released under the MIT License"), ("s/d.c", "code"),
            ("t/e.c", inside), (None, mit)]
    files = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id long, path string, text string")
    got = {r.id: (r.licence, r.inherited_from) for r in licenses.licences(files, "id").collect()}
    assert got == {0: ("MIT", None), 1: ("MIT", "p/LICENSE"), 2: ("MIT", None), 3: ("MIT", "q/terms.txt"),
                   4: ("GPL-2.0", None), 5: (None, None), 6: ("MIT", None), 7: (None, None), 8: ("MIT", None),
                   9: ("MIT", None)}
