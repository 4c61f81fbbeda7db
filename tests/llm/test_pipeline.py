import corpus_pipeline
from pyspark.sql import functions as F


def test_whole_pipeline(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, folder).cache()
        assert kept.columns == docs.columns, name
        assert kept.exceptAll(before).count() == 0 or name == "mixing", name
        assert 0 < kept.count(), name
    shards = corpus_pipeline.assign_shards(spark, kept, folder)
    assert shards.count() == kept.count()
    assert corpus_pipeline.run(spark, folder).count() == kept.count()
    spark.catalog.clearCache()


def test_odd_documents(spark, data_dir, odd_docs):
    """Columns of the input that are named as an operator's own keep their values."""
    for docs in (odd_docs, odd_docs.limit(0)):
        kept = docs
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, kept, f"{data_dir}/sf0.001")
            assert kept.columns == docs.columns, name
            assert kept.dtypes == docs.dtypes
            assert kept.filter((F.col("score") != "own") | (F.col("target") != "own") | (F.col("copies") != "own")).count() == 0
        assert corpus_pipeline.assign_shards(spark, kept, "").count() == kept.count()


def test_missing_and_repeated_ids(spark, data_dir, make_docs):
    """Only copies and leaks go, whatever their ids are."""
    folder = f"{data_dir}/sf0.001"
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in "abcde"]
    docs = make_docs([(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (9, texts[4]), (3, texts[4]), (None, texts[4]), (None, texts[1])])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, folder).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (3, texts[4])], key=str)
    leak = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    docs = make_docs([(None, leak), (None, texts[0]), (1, leak), (1, texts[1])])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, texts[0]), (1, texts[1])], key=str)


def test_corpora_without_languages_or_ids(spark, make_docs):
    docs = make_docs([(None, f"some words of text {i}", None, "ab"[i % 2]) for i in range(300)])
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 300
    mixed = corpus_pipeline.mix_sources(spark, docs, "").groupBy("source").count().collect()
    assert {r.source: round(r["count"], -1) for r in mixed} == {"a": 100, "b": 200}
