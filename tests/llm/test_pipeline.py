"""All stages of the corpus pipeline, one after another."""

import os

import corpus_pipeline


def test_pipeline_keeps_whole_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    kept = result.select(docs.columns)
    assert 0 < result.select("doc_id").distinct().count() == result.count() < docs.count()
    assert kept.exceptAll(docs).count() == 0
    toxic = spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 1").select("doc_id")
    assert kept.join(toxic, "doc_id").count() < toxic.count() / 2
