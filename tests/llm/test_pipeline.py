import shutil

import corpus_pipeline
from tickforge.llm import decontaminate


def test_each_stage_keeps_columns_and_decides(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, root)
        assert out.columns == docs.columns, name
        changed = docs.join(out.withColumnRenamed("text", "new"), "doc_id", "left").filter(
            "not new <=> text").count()
        assert 0 < changed < docs.count() / 2, name


def test_documents_are_not_shuffled_to_drop_some(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated):
        plan = stage(spark, docs, root)._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_run_ends_in_tokens_of_clean_documents(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    out = corpus_pipeline.run(spark, root)
    assert out.columns == ["doc_id", "source", "lang", "ids", "n_tokens"]
    kept = spark.read.parquet(f"{root}/documents.parquet").join(out, "doc_id", "left_semi")
    found = decontaminate.contamination(kept, spark.read.parquet(f"{root}/benchmark.parquet"))
    assert found.count() == out.count() > 50
    assert found.filter(decontaminate.is_contaminated()).count() == 0


def test_stages_accept_empty_and_odd_documents(spark, tmp_folder, data_dir):
    shutil.copytree(f"{data_dir}/sf0.001", f"{tmp_folder}/t")
    read = spark.read.parquet(f"{tmp_folder}/t/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (1, "", None, None, 0),
                                 (1, "", None, None, 0)], read.schema)
    for docs in (read.limit(0), odd):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, f"{tmp_folder}/t").count() <= docs.count()
