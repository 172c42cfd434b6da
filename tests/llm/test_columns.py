"""Operators and the pipeline on documents with further columns, named like their own or with dots."""

import corpus_pipeline
from pyspark.sql import functions as F

from oracle import data_dir
from tickstream.llm import exact_dedup, mixing, quality


def test_further_columns_stay(spark, tmp_path):
    tables = data_dir("sf0.001")
    names = ["score", "quality_score", "size", "a.b"]
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    mark = F.col("doc_id").cast("double")
    more = docs.select("*", *[mark.alias(n) for n in names])
    same = lambda df: all(r[n] == r.doc_id for r in df.drop("text").collect() for n in names)
    assert same(exact_dedup.deduplicate(more)) and same(mixing.mix(more, 1.0, [1.0]))

    labels = spark.read.parquet(f"{tables}/labels.parquet")
    model = quality.train(docs, labels.select("doc_id", F.col("quality").alias("label")))
    scored = quality.score(more, model)
    assert scored.columns == [*(c for c in more.columns if c != "score"), "score"]
    assert all(0 <= r.score <= 1 and r["a.b"] == r.doc_id for r in scored.drop("text").collect())

    more.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert 0 < result.select("doc_id").distinct().count() <= docs.count()
