import corpus_pipeline


def test_stages_accept_an_empty_table(spark, documents, scratch):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents([]), scratch).count() == 0
