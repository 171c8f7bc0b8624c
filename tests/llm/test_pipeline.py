import corpus_pipeline
from depotlens.llm.benchmark_overlap import find_benchmark_passages
from depotlens.llm.near_duplicates import near_duplicate_groups
from depotlens.llm.secret_scan import find_secrets


def test_each_decision_takes_effect(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    mixed = corpus_pipeline.run(spark, root)
    assert mixed.columns == [*docs.columns, "mix_order", "mix_shard"]
    kept = mixed.select(docs.columns).distinct()
    assert 0 < kept.count() < docs.count()
    assert find_benchmark_passages(kept, spark.read.parquet(f"{root}/benchmark.parquet")).count() == 0
    assert find_secrets(kept).where("size(findings) > 0").count() == 0
    assert near_duplicate_groups(kept).where("doc_id <> component_id").count() == 0


def test_odd_documents_pass_every_stage(spark, data_dir):
    root = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
    last = corpus_pipeline.mix_by_source(spark, docs, root)
    assert last.count() > 0
    assert corpus_pipeline.mix_by_source(spark, docs.limit(0), root).count() == 0
