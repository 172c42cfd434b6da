"""Daily-quote responses: validation, latest-bar pick, typed bars and bar history.

A landed response body holds ``{"Time Series (Daily)": {"YYYY-MM-DD": {"1. open":
"..", ...}, ...}}``. Each body is parsed once into a VARIANT and its series cast to
a ``map<string, variant>``; the latest bar is the greatest date key compared as
text, looked up with ``array_max(map_keys(...))``. All of it is narrow, row-local
work: no shuffle until bars of different responses are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions import json as J
from tickstream.functions.frames import computed_once
from tickstream.schemas import DEFAULT_SYMBOL

SERIES_KEY = "Time Series (Daily)"
# Keys of one daily entry, in the order of the bar fields open, high, low, close, volume.
BAR_KEYS = ("1. open", "2. high", "3. low", "4. close", "5. volume")
PRICE_FIELDS = ("open", "high", "low", "close")

_DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
_INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"


def request_symbol(symbol: Column) -> Column:
    """A missing symbol means the default; anything else is kept exactly."""
    return F.coalesce(symbol, F.lit(DEFAULT_SYMBOL))


def parse_decimal(text: Column) -> Column:
    """Decimal number text as DOUBLE; NULL when absent or not a number."""
    return F.when(text.rlike(_DECIMAL_TEXT), F.trim(text).try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Integer text as BIGINT; NULL when absent, fractional or not a number."""
    return F.when(text.rlike(_INTEGER_TEXT), F.trim(text).try_cast("bigint"))


def with_series(responses: DataFrame, keep: list[str]) -> DataFrame:
    """Project ``keep`` plus ``_series`` (map of date to entry) and ``_envelope`` (why the envelope fails).

    Parse, key lookup and map cast each run once per row, in successive
    projections, although the envelope checks refer to each of them.
    """
    doc = responses.select(*keep, "symbol", J.parse("body").alias("_doc"))
    value = doc.select(*keep, "symbol", "_doc", F.try_variant_get("_doc", J.path(SERIES_KEY), "variant").alias("_sv"))
    series = value.select(
        *keep, "symbol", "_doc", "_sv", F.try_variant_get("_sv", "$", "map<string,variant>").alias("_series")
    )
    envelope = (
        F.when(F.col("symbol") == "", F.lit("empty symbol"))
        .when(F.col("_doc").isNull(), F.lit("body is not valid JSON"))
        .when(F.col("_sv").isNull(), F.lit(f"body has no '{SERIES_KEY}' object key"))
        .when(F.col("_series").isNull(), F.lit("series is null or not an object"))
        .when(F.size("_series") == 0, F.lit("series is empty"))
    )
    return computed_once(series.select(*keep, "symbol", "_series", envelope.alias("_envelope")))


def _latest_entry(df: DataFrame, keep: list[str]) -> DataFrame:
    """Add ``date`` (greatest date key) and the typed fields of that entry, each computed once."""
    latest = df.select(*keep, "_series", F.array_max(F.map_keys("_series")).alias("date"))
    entry = latest.select(*keep, "date", F.try_element_at("_series", F.col("date")).alias("_entry"))
    texts = entry.select(
        *keep, "date", *[F.try_variant_get("_entry", J.path(k), "string").alias(f"_t{i}") for i, k in enumerate(BAR_KEYS)]
    )
    values = [parse_decimal(F.col(f"_t{i}")).alias(f) for i, f in enumerate(PRICE_FIELDS)]
    return texts.select(*keep, "date", *values, parse_integer(F.col("_t4")).alias("volume"))


def classify_responses(responses: DataFrame) -> DataFrame:
    """One row per response with its typed latest bar and ``reason`` (NULL when accepted)."""
    keep = ["response_id", "requested_at", "body"]
    df = with_series(responses, keep)
    df = df.select(*keep, request_symbol(F.col("symbol")).alias("symbol"), "_series", "_envelope")
    df = _latest_entry(df, keep + ["symbol", "_envelope"])
    incomplete = F.lit(False)
    for f in (*PRICE_FIELDS, "volume"):
        incomplete = incomplete | F.col(f).isNull()
    reason = F.coalesce(
        F.col("_envelope"),
        F.when(incomplete, F.lit("latest bar has a missing or unparsable value")),
    )
    return computed_once(df.withColumn("reason", reason).drop("_envelope"))


def accepted_bars(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        "response_id", "symbol", "date", *PRICE_FIELDS, "volume"
    )


def rejects(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        F.lit("quotes").alias("feed"),
        F.col("response_id").alias("record_id"),
        "reason",
        F.col("body").alias("details"),
    )


def explode_daily_bars(responses: DataFrame) -> DataFrame:
    """Every entry of every response whose envelope passes, typed, bad values NULL."""
    keep = ["response_id", "requested_at"]
    df = with_series(responses, keep).where(F.col("_envelope").isNull())
    latest = df.select(*keep, "symbol", "_series", F.array_max(F.map_keys("_series")).alias("_latest"))
    exploded = latest.select(
        *keep,
        request_symbol(F.col("symbol")).alias("symbol"),
        "_latest",
        F.explode("_series").alias("date", "_entry"),
    )
    texts = exploded.select(
        *keep, "symbol", "date", "_latest",
        *[F.try_variant_get("_entry", J.path(k), "string").alias(f"_t{i}") for i, k in enumerate(BAR_KEYS)],
    )
    return computed_once(texts.select(
        *keep,
        "symbol",
        "date",
        *[parse_decimal(F.col(f"_t{i}")).alias(f) for i, f in enumerate(PRICE_FIELDS)],
        parse_integer(F.col("_t4")).alias("volume"),
        (F.col("date") == F.col("_latest")).alias("is_latest"),
    ))


def _newest_first(*extra: str) -> Column:
    """Ordering struct: later request wins, then the greater response id."""
    return F.struct(F.col("requested_at"), F.col("response_id"), *[F.col(c) for c in extra])


def merge_bar_history(entries: DataFrame) -> DataFrame:
    """One bar per (symbol, date) from entries with a close; the newest response wins.

    ``max_by`` runs as a partial aggregate before the shuffle, so a symbol that
    dominates the requests still sends at most one partial row per date and map
    task across the network.
    """
    bar = F.struct(*PRICE_FIELDS, "volume")
    return (
        entries.where(F.col("close").isNotNull())
        .groupBy("symbol", "date")
        .agg(
            F.max_by(bar, _newest_first()).alias("bar"),
            F.count("*").alias("n_responses"),
        )
        .select("symbol", "date", *[F.col(f"bar.{f}").alias(f) for f in (*PRICE_FIELDS, "volume")], "n_responses")
    )


def latest_close_per_symbol(bars_with_time: DataFrame) -> DataFrame:
    """Latest accepted bar per exact symbol: greatest date, then later request, then greater id."""
    winner = F.max_by(F.struct("date", "close"), F.struct("date", "requested_at", "response_id"))
    return bars_with_time.groupBy("symbol").agg(winner.alias("w")).select(
        "symbol", F.col("w.date").alias("date"), F.col("w.close").alias("close")
    )
