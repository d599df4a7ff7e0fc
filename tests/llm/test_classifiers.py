import random

import numpy as np
from pyspark.sql import functions as F

from tickforge.llm import quality, toxicity

ORDINARY = ["river", "stone", "window", "garden", "letter", "morning", "paper", "table", "summer"]


def _texts(rng, n, rude):
    """Word lists made up for the test; `vlarg` and `brumf` play the rude words."""
    for i in range(n):
        words = rng.choices(ORDINARY, k=rng.randint(3, 30))
        yield " ".join(words + (["vlarg", "brumf"] if rude and i % 4 == 0 else []))


def test_toxicity_learns_from_positives_and_unlabelled_text(spark):
    rng = random.Random(2)
    texts = list(_texts(rng, 800, True))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, target int")
    confirmed = docs.filter("doc_id % 8 = 0").select("doc_id")
    model = toxicity.train(docs, confirmed, prior=0.25)
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "vlarg " * 50_000), (None, "stone")],
                                "doc_id long, text string")
    got = model.add_score(docs.select("doc_id", "text").union(odd), score_col="s").collect()
    assert len(got) == 804
    assert all((r.s >= 0.7) == ("vlarg" in (r.text or "")) for r in got)
    none = toxicity.train(docs, confirmed.limit(0), prior=0.25)
    assert none.add_score(docs).filter("score > 0.01").count() == 0


def test_positive_unlabelled_risk_ranks_hidden_positives_first():
    rng = np.random.default_rng(1)
    rows = [np.flatnonzero(rng.random(20) < (0.6 if i % 3 == 0 else 0.05)) for i in range(900)]
    confirmed = np.array([int(i % 3 == 0 and i < 300) for i in range(900)])
    w, b = toxicity.fit_positive_unlabelled(rows, confirmed, 20, prior=0.25)
    scores = np.array([w[r].sum() + b for r in rows])
    truth = np.arange(900) % 3 == 0
    assert ((scores > 0) == truth)[300:].mean() > 0.95


def test_quality_separates_forms_and_handles_odd_rows(spark):
    rng = random.Random(4)
    good = [t.capitalize() + ".\n" + t for t in _texts(rng, 200, False)]
    poor = [" ".join(w.upper() + "!!" for w in t.split()) for t in _texts(rng, 60, False)]
    rows = [(i, t, int(i < 200)) for i, t in enumerate(good + poor)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = docs.select("doc_id", "quality").union(spark.createDataFrame(
        [(1, None), (None, 1), (9999, 0)], "doc_id long, quality int"))
    model = quality.train(docs, labels)
    wrong = model.add_score(docs).filter("cast(score >= 0.5 as int) != quality")
    assert wrong.count() == 0
    odd = spark.createDataFrame([(None,), ("",), ("\n",), ("x " * 60_000,)], "text string")
    assert model.add_score(odd).filter("score between 0 and 1").count() == 4
    one_class = quality.train(docs, labels.filter("quality = 1"))
    assert one_class.add_score(docs).filter("score < 0.99").count() == 0
    assert quality.train(docs.limit(0), labels).add_score(docs).filter("score > 0.01").count() == 0


def test_hinge_fit_equals_its_definition_on_a_tiny_problem():
    rows, good = [np.array([0]), np.array([1])], np.array([1, 0])
    w, bias = quality.fit_hinge(rows, np.array([1.0, -1.0]), good, cost=10.0, passes=200)
    assert w[0] + bias >= 0.999 and w[1] + bias <= -0.999


def test_held_out_accuracy_on_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    known = labels.filter(~held)
    good = quality.train(docs, known)
    toxic = toxicity.train(docs.filter(~held), known.filter("toxic = 1"), 0.1)
    rows = good.add_score(docs.filter(held).join(labels, "doc_id"), score_col="good")
    rows = toxic.add_score(rows, score_col="bad")
    right = rows.agg(F.avg(((F.col("good") >= 0.3).cast("int") == F.col("quality")).cast("int")),
                     F.avg(((F.col("bad") >= 0.7).cast("int") == F.col("toxic")).cast("int"))).first()
    assert right[0] > 0.98 and right[1] > 0.95


def test_wording_alone_tells_good_from_poor(spark):
    good = ["clear", "brief", "sound", "careful"]
    poor = ["cheap", "click", "prize", "winner"]
    text = lambda i, words: f"some {words[i % 4]} writing with {words[i // 4 % 4]} parts number{chr(97 + i % 26)}"
    rows = [(i, text(i // 2, good if i % 2 else poor), i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(docs, docs.select("doc_id", "quality"))
    new = spark.createDataFrame([(1, "Careful and clear pages"), (0, "a prize for every click"),
                                 (0, "the winner: cheap"), (1, "brief, yet sound")], "quality int, text string")
    scores = {r.text: (r.score, r.quality) for r in model.add_score(new).collect()}
    assert min(s for s, q in scores.values() if q) > max(s for s, q in scores.values() if not q)
