"""What happens around events: prices about a surge of mentions, news about a great price move."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.time import parse_iso_date


def surges(mentions: DataFrame, least: int = 3, times: int = 3, days: int = 28) -> DataFrame:
    """(symbol, day) with at least ``least`` posts and over ``times`` the mean of the ``days`` before.

    Days without mentions count 0. The first ``days`` of the data have too little before them and hold no surge.
    """
    daily = mentions.where(F.col("day").isNotNull()).withColumn("at", F.unix_date("day"))
    before = Window.partitionBy("symbol").orderBy("at").rangeBetween(-days, -1)
    usual = F.coalesce(F.sum("posts").over(before), F.lit(0))
    start = daily.agg(F.min("at")).first()[0]
    # posts > times * usual / days, in whole numbers.
    found = daily.withColumn("usual", usual).where((F.col("posts") >= least) & (F.col("posts") * days > F.col("usual") * times))
    return found.where(F.col("at") >= F.lit(start) + days).select("symbol", "day")


def excess_returns(returns: DataFrame) -> DataFrame:
    """``returns`` numbered per symbol by date, with what each is above the mean of its date."""
    market = returns.groupBy("date").agg(F.avg("ret").alias("market"))
    place = F.row_number().over(Window.partitionBy("symbol").orderBy("date"))
    return returns.select("symbol", "date", "ret", place.alias("place")).join(market, "date").select(
        "symbol", parse_iso_date("date").alias("day"), "place", (F.col("ret") - F.col("market")).alias("excess")
    )


def returns_around(events: DataFrame, bars: DataFrame, first: int = -5, last: int = 10, wait: int = 7) -> DataFrame:
    """Mean excess return at each offset from the events' bars, and the sum so far.

    An event's bar is the symbol's first one on its day or up to ``wait`` days later. Events of
    one bar count once. Every event asks for a fixed number of days and bars, so all joins are on equal keys.
    """
    ahead = F.explode(F.transform(F.sequence(F.lit(0), F.lit(wait)), lambda d: F.date_add("day", d))).alias("day")
    met = events.select("symbol", F.col("day").alias("event"), ahead).join(bars.select("symbol", "day", "place"), ["symbol", "day"])
    hit = met.groupBy("symbol", "event").agg(F.min("place").alias("bar")).select("symbol", "bar").distinct()
    asked = hit.select("symbol", "bar", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("offset")).withColumn("place", F.col("bar") + F.col("offset"))
    found = asked.join(bars.where(F.col("excess").isNotNull()).select("symbol", "place", "excess"), ["symbol", "place"])
    means = found.groupBy("offset").agg(F.count("*").alias("events"), F.avg("excess").alias("excess"))
    upto = Window.orderBy("offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return means.withColumn("cumulative", F.sum("excess").over(upto))


def greatest_moves(returns: DataFrame, top: int = 10, gap: int = 4) -> DataFrame:
    """The ``top`` greatest rises or falls of each date, without moves over more than ``gap`` days."""
    day, prev = parse_iso_date("date"), parse_iso_date("prev_date")
    moves = returns.where(F.col("ret").isNotNull() & (F.date_diff(day, prev) <= gap))
    order = Window.partitionBy("date").orderBy(F.abs("ret").desc(), "symbol")
    return moves.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("date", "rank", "symbol", "ret", "prev_date")


def explained(moves: DataFrame, named: DataFrame, mentions: DataFrame) -> DataFrame:
    """``moves`` with the news and posts that name the symbol since the bar before.

    ``named`` has a row (symbol, day, headline) for each message and symbol; ``mentions`` has posts per
    symbol and day. Moves are few per date, so they select the messages before anything is counted.
    """
    start, end = F.date_add(parse_iso_date("prev_date"), 1), parse_iso_date("date")
    days = moves.select("date", "symbol", F.explode(F.sequence(start, end)).alias("day"))
    texts = named.join(days, ["symbol", "day"]).groupBy("date", "symbol", "headline").agg(F.count("*").alias("n"))
    news = texts.groupBy("date", "symbol").agg(F.sum("n").alias("headlines"), F.min_by("headline", F.struct(-F.col("n"), "headline")).alias("top_headline"))
    posts = mentions.join(days, ["symbol", "day"]).groupBy("date", "symbol").agg(F.sum("posts").alias("posts"))
    counted = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return moves.join(news, ["date", "symbol"], "left").join(posts, ["date", "symbol"], "left").select(
        "date", F.col("rank").cast("int"), "symbol", "ret", counted("headlines"), "top_headline", counted("posts")
    )
