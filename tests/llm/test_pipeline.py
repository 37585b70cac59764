"""The corpus pipeline over a small folder of tables."""

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, sf0001), name)
        assert docs.columns == columns + ["shard"] * (name == "shards")
        if name in ("language", "near_duplicates", "benchmark"):
            assert before // 2 < docs.count() <= before
            before = docs.count()
    assert docs.where("shard IS NULL").count() == 0


def test_an_empty_corpus_passes(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, sf0001), "empty")
    assert docs.count() == 0
