from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf).checkpoint()
        assert kept.columns == docs.columns, name
        assert kept.dtypes == docs.dtypes, name
        assert kept.join(docs.select("doc_id"), "doc_id", "left_anti").count() == 0
        docs = kept
        sizes.append(docs.count())
    assert all(a >= b > 0.5 * a for a, b in zip(sizes, sizes[1:])), sizes
    assert sizes[1] == spark.read.parquet(f"{sf}/documents.parquet").where(F.col("text").rlike(r"\p{L}")).count()


def test_run_encodes_what_is_left(spark, sf):
    out = corpus_pipeline.run(spark, sf)
    assert out.count() > 0 and out.where("NOT round_trip OR size(ids) <> n_pieces").count() == 0
    assert out.count() == out.select("doc_id").distinct().count()
    assert out.where("other_ids = ids OR other_ids IS NULL AND n_pieces > 1").count() == 0


def test_empty_and_null_documents(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, sf).count() == 0
    nulls = docs.limit(3).select(*[F.lit(None).cast(t).alias(c) for c, t in docs.dtypes])
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, nulls, sf).count() == 3
