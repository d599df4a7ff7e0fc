import random

from pyspark.sql import functions as F

from tickforge.llm import simhash
from tickforge.llm.common import connected_components


def _distance(a, b):
    return ((a ^ b) & (2 ** 64 - 1)).bit_count()


def _roots(values, near):
    root = {v: v for v in values}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in values:
        for b in values:
            if a < b and near(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {v: find(v) for v in values}


def test_fingerprint_equals_a_plain_majority_of_shingle_hashes(spark):
    texts = ["", " \t ", "One", "a B c d e a b c d e", "Äh é ü  ö\x0bÑ a-b\n" * 3]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    for _, t, got in rows.select("i", "t", simhash.simhash("t", 4)).collect():
        words = t.encode().lower().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [spark.range(1).select(F.xxhash64(F.lit(s.decode()))).first()[0] & (2 ** 64 - 1)
                  for s in shingles]
        want = sum(1 << b for b in range(64)
                   if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
        assert got & (2 ** 64 - 1) == want


def test_links_equal_all_close_pairs(spark):
    rng = random.Random(3)
    values = {0, -1, -2 ** 63, 2 ** 63 - 1}
    for _ in range(40):
        base = rng.getrandbits(64)
        for flips in (0, 1, 2, 3, 4, 5):
            x = base
            for bit in rng.sample(range(64), flips):
                x ^= 1 << bit
            values.add(x - 2 ** 64 if x >> 63 else x)
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for k in (1, 3, 4):
        got = simhash.fingerprint_links(df, k).collect()
        want = {(a, b) for a in values for b in values if a < b and _distance(a, b) <= k}
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_fingerprint_entries_are_not_broadcast(spark, tmp_folder):
    spark.range(1000).select(F.col("id").alias("fingerprint")).write.parquet(tmp_folder + "/f")
    links = simhash.fingerprint_links(spark.read.parquet(tmp_folder + "/f"), 4)
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_components_of_chains_stars_and_none(spark):
    pairs = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 9)] + [(7, 7)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = {r.node: r.root for r in connected_components(df, "a", "b").collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{100 + i: 100 for i in range(9)}}
    assert connected_components(df.limit(0), "a", "b").count() == 0


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(3000))
    rows = [(5, text, "x"), (3, text + " tail", "y"), (9, None, None), (8, "", "z"), (8, "", "z"),
            (None, text, "n"), (1, "quite another text with words", "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = sorted(simhash.near_duplicates(docs).select("doc_id", "component_id").collect(),
                 key=lambda r: (r[0] is None, r[0] or 0))
    assert [tuple(r) for r in got] == [(1, 1), (3, 3), (5, 3), (8, 8), (8, 8), (9, 8), (None, 3)]
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r[2] for r in kept.collect()) == ["q", "y", "z"]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_equal_brute_force_on_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    got = simhash.near_duplicates(docs).collect()
    roots = _roots({r.fingerprint for r in got}, lambda a, b: _distance(a, b) <= 4)
    lowest = {}
    for r in got:
        root = roots[r.fingerprint]
        lowest[root] = min(lowest.get(root, r.doc_id), r.doc_id)
    assert all(r.component_id == lowest[roots[r.fingerprint]] for r in got)
