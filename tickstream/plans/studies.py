"""Studies that relate news, forum posts and prices to each other, and indexes, versions and forecasts of the price history."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.sentiment import model_scorer, score_with_lexicon
from tickstream.functions.text import paren_symbols
from tickstream.functions.time import utc_date
from tickstream.operators import asof, backtest, classifier, events, forecast, index, linking, overlap, patterns, revisions
from tickstream.operators import bars as B
from tickstream.operators import headlines as H
from tickstream.operators import prices as PR
from tickstream.operators import quotes as Q
from tickstream.plans import headlines as HP
from tickstream.plans import posts as PP
from tickstream.plans import quotes as QP
from tickstream.plans.topics import decoded_prices
from tickstream.session import run_folder
from tickstream.sources.landed import read_table


def headline_price_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price of a symbol when a headline named it, and its last price of the day after."""
    named = HP.headlines(spark, tables_dir).select("partition", "offset", "timestamp", F.explode(paren_symbols("headline")).alias("symbol"))
    prices = PR.valid(decoded_prices(spark, tables_dir)).where(F.col("price") > 0)
    return asof.price_impact(named, prices, run_folder(spark, "headline_price_impact")).select(
        "partition", "offset", "symbol", "timestamp", "price_before", "price_after", "change"
    )


def train_headline_classifier(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Train and save a classifier on headlines that the word list settles, and label all headlines with it.

    The model is saved as ``model`` in ``folder`` and labels come from the saved copy.
    """
    root = folder or run_folder(spark, "train_headline_classifier")
    rows, model = os.path.join(root, "headlines"), os.path.join(root, "model")
    distinct = H.non_blank(HP.headlines(spark, tables_dir)).select("headline").distinct()
    # Fitting reads the headlines many times: write them once.
    classifier.with_split(score_with_lexicon(distinct, "headline", HP.lexicon(spark, tables_dir))).write.parquet(rows)
    labelled = spark.read.parquet(rows)
    classifier.fit(labelled).save(model)
    return classifier.predict(PipelineModel.load(model), labelled.select("headline", "split"))


def sentiment_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily return and equity of buying symbols with good news and shorting those with bad news."""
    messages = H.non_blank(HP.headlines(spark, tables_dir))
    labelled = model_scorer(read_table(spark, tables_dir, "sentiment_model"))(messages, "headline")
    news = B.next_bar_after(H.symbol_sentiment_daily(labelled), QP.daily_returns(spark, tables_dir))
    return backtest.compounded(backtest.positions(news))


def outlet_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many headlines each two outlets shared in a month, estimated from a table of daily sketches."""
    path = os.path.join(run_folder(spark, "outlet_overlap"), "daily")
    overlap.daily_sketches(HP.headlines(spark, tables_dir)).write.parquet(path)
    return overlap.monthly_overlap(spark.read.parquet(path))


def price_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slides of three or more falling bars of each symbol, with their depth and recovery."""
    return patterns.price_slides(QP.bar_history(spark, tables_dir))


def _written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` written once as a table, for jobs that read it several times."""
    path = os.path.join(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def market_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily return and level of an index of the fifty most traded symbols, chosen anew each month."""
    history = _written(QP.bar_history(spark, tables_dir).select("symbol", "date", "close", "volume"), run_folder(spark, "market_index"), "history")
    return index.level(B.daily_returns(history), index.monthly_members(history))


def bar_revision_history(spark: SparkSession, tables_dir: str, folder: str | None = None, batch: str = "landed") -> DataFrame:
    """Every version of each daily bar with the period in which it was current.

    With ``folder``, the responses are merged as ``batch`` into the table stored there.
    """
    entries = Q.explode_daily_bars(QP.responses(spark, tables_dir))
    return revisions.merge(spark, folder or run_folder(spark, "bar_revision_history"), entries, batch)


def link_posts_to_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline of the last three days that each forum post most likely discusses."""
    folder = run_folder(spark, "link_posts_to_news")
    told = PP.listings(spark, tables_dir).where("post_id IS NOT NULL AND title IS NOT NULL AND created_utc IS NOT NULL")
    first = told.groupBy("post_id").agg(F.min(F.struct("created_utc", "title")).alias("first"))
    created = F.round(F.col("first.created_utc") * 1_000_000).cast("bigint")
    posts = _written(first.select("post_id", "first.title", created.alias("created")), folder, "posts")
    news = _written(HP.headlines(spark, tables_dir).select("headline", F.unix_micros("timestamp").alias("sent")), folder, "news")
    return linking.link_to_earlier(posts, news)


def forecast_volume(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Forecast each symbol's volume on the latest fifth of all dates, by a model fitted on the dates before.

    The model is saved as ``model`` in ``folder`` and forecasts come from the saved copy. Where no
    bar before the test dates has an earlier one, there is nothing to fit, and the forecast is the last volume.
    """
    root = folder or run_folder(spark, "forecast_volume")
    history = _written(QP.bar_history(spark, tables_dir).select("symbol", "date", "close", "volume"), root, "history")
    start = forecast.first_test_date(history)
    rows = forecast.with_features(history)
    tested, earlier = rows.where(F.col("date") >= start), rows.where(F.col("date") < start)
    if earlier.isEmpty():
        return tested.select("symbol", "date", "volume", "previous", F.col("previous").cast("double").alias("forecast"))
    model = os.path.join(root, "model")
    forecast.fit(earlier).save(model)
    return forecast.predict(PipelineModel.load(model), tested)


def mention_surge_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean return above the market's on the bars around a surge of forum mentions."""
    folder = run_folder(spark, "mention_surge_study")
    bars = _written(events.excess_returns(_written(QP.daily_returns(spark, tables_dir), folder, "returns")), folder, "bars")
    mentions = _written(PP.ticker_mentions(spark, tables_dir), folder, "mentions")
    return events.returns_around(events.surges(mentions), bars)


def explain_big_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten greatest price moves of each date with the news and posts since the bar before."""
    moves = _written(events.greatest_moves(QP.daily_returns(spark, tables_dir)), run_folder(spark, "explain_big_moves"), "moves")
    messages = H.non_blank(HP.headlines(spark, tables_dir))
    named = messages.select(F.explode(paren_symbols("headline")).alias("symbol"), utc_date("timestamp").alias("day"), "headline")
    return events.explained(moves, named, PP.ticker_mentions(spark, tables_dir))
