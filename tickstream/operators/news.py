"""News-search responses: envelope check, all-or-nothing first-N articles, flattening.

A body holds ``{"articles": [{"title", "source": {"name"}, "publishedAt", "url"}, ...]}``
in provider order. The ingest looks only at the first ``n`` elements: if any of
them lacks a required key (a key with a JSON null value is present), or has a
null source or a source without ``name``, the whole response is rejected. The
checks are higher-order functions over the parsed array, so a response is one
row until the accepted ones are exploded; nothing shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions import json as J
from tickstream.functions.frames import computed_once

FIRST_N = 5
REQUIRED_KEYS = ("title", "url", "publishedAt", "source")


def article_complete(a: Column) -> Column:
    """True when an element is an object with every key the producer reads."""
    ok = F.lit(True)
    for key in REQUIRED_KEYS:
        ok = ok & J.has_key(a, key)
    source = J.field(a, "source")
    return ok & ~F.coalesce(J.is_json_null(source), F.lit(True)) & J.has_key(source, "name")


def _article_columns(a: Column) -> list[Column]:
    return [
        J.string_field(a, "title").alias("title"),
        J.string_field(a, "source", "name").alias("source"),
        J.string_field(a, "publishedAt").alias("published_at"),
        J.string_field(a, "url").alias("url"),
    ]


def _with_articles(responses: DataFrame, keep: list[str]) -> DataFrame:
    """Project ``keep`` plus ``_doc`` and ``_articles`` (NULL unless an array), each parsed once."""
    doc = responses.select(*keep, J.parse("body").alias("_doc"))
    return doc.select(*keep, "_doc", F.try_variant_get("_doc", "$.articles", "array<variant>").alias("_articles"))


def classify_responses(responses: DataFrame, n: int = FIRST_N) -> DataFrame:
    """One row per response with ``_kept`` (its first ``n`` articles) and ``reason``."""
    keep = ["response_id", "requested_at", "body"]
    arts = _with_articles(responses, keep)
    kept = arts.select(*keep, "_doc", "_articles", F.slice("_articles", 1, n).alias("_kept"))
    reason = (
        F.when(F.col("_doc").isNull(), F.lit("body is not valid JSON"))
        .when(F.col("_articles").isNull(), F.lit("body has no 'articles' array"))
        .when(
            ~F.forall("_kept", article_complete),
            F.lit(f"an article among the first {n} lacks title, url, publishedAt or source name"),
        )
    )
    return computed_once(kept.select(*keep, "_kept", reason.alias("reason")))


def accepted_articles(classified: DataFrame) -> DataFrame:
    exploded = classified.where(F.col("reason").isNull()).select(
        "response_id", F.posexplode("_kept").alias("_pos", "_a")
    )
    return exploded.select(
        "response_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        *_article_columns(F.col("_a")),
    )


def rejects(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        F.lit("news").alias("feed"),
        F.col("response_id").alias("record_id"),
        "reason",
        F.col("body").alias("details"),
    )


def explode_articles(responses: DataFrame) -> DataFrame:
    """Every object element of every valid ``articles`` array, with absent fields NULL."""
    arts = _with_articles(responses, ["response_id"])
    exploded = arts.select("response_id", F.posexplode("_articles").alias("_pos", "_a"))
    objects = computed_once(exploded.select("response_id", "_pos", "_a", J.kind("_a").alias("_kind")))
    objects = objects.where(F.col("_kind").startswith("OBJECT"))
    return objects.select(
        "response_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        *_article_columns(F.col("_a")),
        article_complete(F.col("_a")).alias("has_all_keys"),
    )
