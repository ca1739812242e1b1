"""The pipeline end to end, on a small table set."""

import corpus_pipeline


def test_each_stage_passes_on_whole_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, left, small_dir).checkpoint()
        assert found.columns == docs.columns and 0 < found.count() <= left.count(), name
        left = found
    result = corpus_pipeline.run(spark, small_dir).collect()
    assert sorted(r["doc_id"] for r in result) == sorted(r["doc_id"] for r in left.collect())
    assert all(r["lossless"] for r in result)
