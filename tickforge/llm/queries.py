"""Corpus operators applied to whole tables: each takes a session and a folder of Parquet tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm import (
    bpe, decontaminate, divergence, exactdedup, infill, licenses, linededup, quality, secrets, simhash,
    sourceaudit, toxicity, warc,
)
from tickforge.session import scratch_path

RANK_FILE = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id among its near copies."""
    found = simhash.near_duplicates(_table(spark, root, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                        .alias("fingerprint"), "component_id")


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded as byte-level BPE tokens and decoded again, as counts and digests."""
    codec = bpe.BytePairCodec(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    docs = codec.decode(codec.encode(_table(spark, root, "documents").select("doc_id", "text"))
                        .drop("text"))
    return docs.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def _fold(folds: int):
    """A document's fold, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _scored(docs: DataFrame, held_out, model, threshold: float) -> DataFrame:
    scored = model.add_score(docs.select("doc_id", held_out.alias("held_out"), "text")).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Trained on the labelled toxic rows, with their share of all labelled rows as the prior."""
    prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    return toxicity.train(docs, labels.filter("toxic = 1"), prior)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a third of the ids never contributes labels."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = toxicity_model(docs.filter(_fold(3) != 1), labels.filter(_fold(3) != 1))
    return _scored(docs, _fold(3) == 1, model, 0.7)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids never contributes labels."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = quality.train(docs, labels.filter(_fold(5) != 0))
    return _scored(docs, _fold(5) == 0, model, 0.3)


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays, its group's size and its text's digest."""
    return exactdedup.exact_duplicates(_table(spark, root, "documents"), digest_col="text_sha256")


def documents_without_recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that recur across documents, and how many were dropped."""
    return linededup.drop_recurring_lines(_table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which items those are."""
    found = decontaminate.contamination(_table(spark, root, "documents"),
                                        _table(spark, root, "benchmark"))
    names = F.array_sort(F.col("items").cast("array<string>"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated().alias("contaminated"))


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets: matches of the rules by kind, and all spans with the models'."""
    found = secrets.find_secrets(_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(
        f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to a content-addressed WARC archive and read back from it."""
    folder = scratch_path(spark, "warc")
    warc.write_archive(_table(spark, root, "pages"), folder)
    kind = warc.header_field("WARC-Type")
    return warc.read_archive(spark, folder).select(
        warc.record_reference("WARC-Record-ID").cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), kind.alias("record_type"),
        warc.record_reference("WARC-Refers-To").cast("long").alias("refers_to"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licence of every document and web page: its own notice's, or that of its site's licence file.

    Pages lie in the folders of their addresses. Documents have no path, so they only get the licence
    that they name themselves. One of doc_id and page_id is NULL in each row.
    """
    docs = _table(spark, root, "documents").select(
        F.struct("doc_id", F.lit(None).cast("long").alias("page_id")).alias("id"),
        F.lit(None).cast("string").alias("path"), "text")
    place = F.nullif(F.regexp_extract("url", "^[A-Za-z]+://([^?#]*)", 1), F.lit(""))
    pages = _table(spark, root, "pages").select(
        F.struct(F.lit(None).cast("long").alias("doc_id"), "page_id").alias("id"),
        place.alias("path"), F.col("html").alias("text"))
    return licenses.licences(docs.unionByName(pages), "id").select("id.*", "path", "licence", "similarity",
                                                                  "inherited_from")


def infill_examples(spark: SparkSession, root: str) -> DataFrame:
    """Every document as a fill-in-middle example, with the digests of it and of the text rebuilt from it."""
    made = infill.infill(_table(spark, root, "documents").select("doc_id", "text"))
    text = infill.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(text.cast("binary"), 256).alias("restored_sha256"))


def rule_checked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measures and whether it reads like its language."""
    checked = divergence.quality_rules(_table(spark, root, "documents").select("doc_id", "lang", "text"))
    return checked.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                          "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance")


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Per source of each language, its divergence from the other sources and its distinctive terms."""
    return sourceaudit.source_divergence(_table(spark, root, "documents"))
