"""Corpus jobs over the ``documents``, ``embeddings`` and ``pages`` tables."""

from __future__ import annotations

import os
import secrets
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm import bpe, divergence, exact_dedup, fingerprints, language_model, mixing, private_data, quality, resampling, sharding, similarity, topk, warc
from tickstream.llm.tables import stored
from tickstream.session import run_folder

#: Sources in code-point order take these weights in turn.
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]
#: The mix holds this many times the words of the corpus.
MIX_SHARE = 1.5
#: A document of at least this probability of good quality is kept.
GOOD = 0.3
#: Shards of the training set.
SHARDS = 8


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def _fifth() -> Column:
    """The fifth of the documents, 0 to 4, that a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.copy_report(documents(spark, tables))


def shard_plan(spark: SparkSession, tables: str) -> DataFrame:
    """The shard and place of every document, shards holding nearly equal bytes."""
    placed = sharding.shard_documents(documents(spark, tables), SHARDS, f"{run_folder(spark, 'shard-map')}/map")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    mixed = mixing.mixed(documents(spark, tables).select("doc_id", "text", "source"), MIX_SHARE, SOURCE_WEIGHTS)
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages as de-duplicated WARC archives and report the records read back."""
    folder = f"{run_folder(spark, 'warc')}/archives"
    warc.write_archives(warc.resolve(spark.read.parquet(f"{tables}/pages.parquet")), folder)
    records = stored(warc.read_archives(spark, folder, payloads=False).drop("payload", "target_uri"), "warc-records")
    return warc.follow_revisits(records).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def encoded_documents(spark: SparkSession, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode all documents, decode the ids again, and report digests of both."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    decoded = bpe.decode(bpe.encode(documents(spark, tables), tokenizer_json), tokenizer_json)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents with a language model that has not seen a fifth of them."""
    docs = documents(spark, tables)
    held_out = _fifth() == 1
    scores = language_model.score(docs, language_model.train(docs.where(~held_out)))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score the quality of all documents, learning from the labels of four fifths of them."""
    docs = documents(spark, tables).select("doc_id", "text")
    scores = quality.score(docs, quality_model(spark, docs, tables)).drop("text")
    return scores.select(
        "doc_id", (_fifth() == 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def quality_model(spark: SparkSession, docs: DataFrame, tables: str) -> quality.Classifier:
    """A classifier of ``labels.quality``, fitted without the held-out fifth of the documents."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(_fifth() != 0)
    return quality.train(docs, labels.select("doc_id", F.col("quality").alias("label")))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five best other embeddings of every fiftieth one, by whole-number inner product."""
    return topk.search(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 50 == 0, 5)


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The class of similar texts of every document and its number of links."""
    return similarity.join_similar(documents(spark, tables))


def documents_without_private_data(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with personal data and secrets replaced, under a key that only this run knows."""
    docs = documents(spark, tables).select("doc_id", "text")
    return private_data.with_surrogates(docs, secrets.token_bytes(32))


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language differ, and the words that mark each source."""
    return divergence.compare_sources(documents(spark, tables))


def benchmark_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Weigh all documents by their likeness to the benchmark texts and draw a tenth of them."""
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    return resampling.resample(documents(spark, tables), benchmark)


def linked_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies that it belongs to."""
    return fingerprints.link_fingerprints(documents(spark, tables))
