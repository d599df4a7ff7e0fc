"""Stages that turn raw documents into clean, tokenised training text.

Each stage takes the documents its predecessor kept and a folder of tables, and returns a table that
`run` stores and reads back for the next one. All but the last return the columns of documents.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm import bpe, decontaminate, linededup, queries, simhash
from tickforge.llm.common import numbered, stored

TOXIC_SCORE = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored under the toxicity threshold, with a model trained on the labelled ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = queries.toxicity_model(docs, labels)
    scored = model.add_score(docs, score_col="_toxic")
    return scored.filter(F.col("_toxic") < TOXIC_SCORE).drop("_toxic")


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that recur across them; n_chars follows the text."""
    out = linededup.drop_recurring_lines(docs)
    changed = F.when(F.col("dropped_lines") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.withColumn("n_chars", F.coalesce(changed, "n_chars")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each(docs, shingle=4, max_bits=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't repeat benchmark passages in one word of twenty or more."""
    rows = numbered(docs, "rows-to-check")
    found = decontaminate.contamination(rows.select("row", "doc.text"), spark.read.parquet(
        f"{sf_dir}/benchmark.parquet"), id_col="row")
    # Once stored, a short list is known to be short, and the documents need no shuffle.
    bad = stored(found.filter(decontaminate.is_contaminated()).select("row"), "contaminated")
    return rows.join(bad, "row", "left_anti").select("doc.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them again."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)
    codec = bpe.BytePairCodec(spark, rank_file, keep_tables=False, kept_states=20_000, kept_words=40_000)
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    ids = codec.encode(docs.select("doc_id", "source", "lang", "text"))
    # Stored in between, the ids are decoded by the workers that encoded them, not by more of them.
    out = codec.decode(stored(ids.withColumn("digest", digest).drop("text"), "ids"))
    same = F.sha2("decoded", 256) == F.col("digest")
    checked = F.when(same, F.col("ids")).otherwise(
        F.raise_error(F.lit("decoded tokens differ from the text")).cast("array<int>"))
    return out.select("doc_id", "source", "lang", checked.alias("ids"),
                      F.size("ids").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_recurring_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the clean documents in a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
