import re

from tickforge.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute(docs, items, window):
    windows = {}
    for item, text in items:
        w = _words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            windows.setdefault(tuple(w[i:i + window]), set()).add(item)
    sizes, out = {len(w) for w in windows}, {}
    for doc, text in docs:
        w, hit, found = _words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (key := tuple(w[i:i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[key]
        out[doc] = len(w), len(hit), sorted(found)
    return out


def _check(spark, docs, items, window=13):
    d = spark.createDataFrame(docs, "doc_id long, text string")
    b = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.contamination(d, b, window=window).collect()
    assert len(got) == len(docs)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == _brute(docs, items, window)


def test_windows_overlaps_short_items_and_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(40))
    items = [(1, long), (2, "w3 w4 w5"), (3, "Solo"), (4, ""), (5, None), (6, long), (7, "a a a a a a"),
             (8, " ".join(f"w{i}" for i in range(10, 30))), (9, "É-ñ É")]
    docs = [(1, None), (2, ""), (3, "x " + long.upper() + " y"), (4, " ".join(long.split()[:12])),
            (5, " ".join(long.split()[5:18]) + " z " + " ".join(long.split()[20:33])), (6, "a " * 30),
            (7, "solo, SOLO! w3-w4-w5"), (8, long + " " + long), (9, "é-ñ É"), (10, "É-ñ É É"),
            (11, "plain " * 30_000 + long)]
    _check(spark, docs, items)
    _check(spark, docs[:3], [(4, "")])


def test_repeated_rows_and_missing_ids_are_measured_each_for_itself(spark):
    text = " ".join(f"w{i}" for i in range(14))
    docs = spark.createDataFrame([(1, text), (1, text), (1, "w1 plain"), (None, text), (None, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, text)], "item_id long, text string")
    got = sorted(map(tuple, decontaminate.contamination(docs, items).collect()), key=str)
    assert got == sorted([(1, 14, 14, [7]), (1, 14, 14, [7]), (1, 2, 0, []), (None, 14, 14, [7]),
                          (None, 0, 0, [])], key=str)


def test_equals_brute_force_on_documents(spark, data_dir):
    read = lambda name: [tuple(r) for r in spark.read.parquet(
        f"{data_dir}/sf0.01/{name}.parquet").select(
        "doc_id" if name == "documents" else "item_id", "text").collect()]
    _check(spark, read("documents"), read("benchmark"))
