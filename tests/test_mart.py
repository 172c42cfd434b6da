"""The daily symbol table holds every dated row of its feeds, once."""

from pyspark.sql import functions as F

from oracle import data_dir
from tickstream.plans import feeds, headlines, posts, quotes


def test_mart_adds_up(spark):
    tables = data_dir("sf0.01")
    mart = feeds.daily_symbol_mart(spark, tables).cache()
    total = lambda df, c: df.where("day is not null").agg(F.sum(c)).first()[0]
    assert mart.count() == mart.select("symbol", "day").distinct().count()
    assert total(mart, "headlines") == total(headlines.symbol_news_sentiment_daily(spark, tables), "messages")
    assert total(mart, "posts") == total(posts.ticker_mentions(spark, tables), "posts")
    assert mart.where("close is not null").count() == quotes.bar_history(spark, tables).count()
    assert mart.where("ret is not null").count() == quotes.daily_returns(spark, tables).where("ret is not null").count()
    assert mart.where("headlines is null or positive is null or negative is null or posts is null").count() == 0
