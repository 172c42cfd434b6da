"""Plan checks: Python never runs per row, and per-row extraction never shuffles."""

import datetime as dt

import pytest

from jobs import job
from oracle import PLANS_DIR, data_dir
from tickstream.operators import messages as M
from tickstream.operators import news as N
from tickstream.operators import quotes as Q
from tickstream.plans import headlines as HP
from tickstream.plans import studies as SP
from tickstream.schemas import NEWS_RESPONSES, QUOTE_RESPONSES, TOPIC_LOG
from tickstream.streaming import feeds as streams

STREAMING = {"read_topic_earliest", "project_sentiment_doc"}
BATCH_JOBS = sorted(
    p.stem
    for p in PLANS_DIR.glob("*.sql")
    if job(p.stem) is not None and not hasattr(streams, p.stem) and p.stem not in STREAMING
)
T0 = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_row_at_a_time_python(spark, name):
    plan = physical(job(name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if name != "exponential_moving_average":
        assert "FlatMapGroupsInPandas" not in plan


def test_extraction_is_row_local(spark):
    quotes = spark.createDataFrame([(1, "A", T0, '{"Time Series (Daily)": {}}')], QUOTE_RESPONSES)
    news = spark.createDataFrame([(1, "stocks", T0, '{"articles": []}')], NEWS_RESPONSES)
    log = spark.createDataFrame([(None, bytearray(b"{}"), "stock_prices", 0, 0, T0)], TOPIC_LOG)
    for df in (
        Q.classify_responses(quotes),
        Q.accepted_bars(Q.classify_responses(quotes)),
        N.accepted_articles(N.classify_responses(news)),
        M.decode(log, M.price_decoder()),
        M.decode(log, M.headline_decoder()),
    ):
        plan = physical(df)
        assert "Exchange" not in plan, plan
        assert "Python" not in plan, plan


def test_similar_long_headlines_stay_where_they_are_compared(spark):
    """Nearly all long headlines can resemble each other, so their pairs are too many to shuffle."""
    lines = physical(HP.headline_near_duplicates(spark, data_dir("sf0.001"))).splitlines()
    compared = next(i for i, line in enumerate(lines) if "FlatMapGroupsInArrow" in line)
    depth = lambda line: len(line) - len(line.lstrip(" :+-*"))
    above = [line for i, line in enumerate(lines[:compared]) if all(depth(later) > depth(line) for later in lines[i + 1 : compared + 1])]
    assert above and not any("Exchange" in line or "Join" in line for line in above)


def test_posts_and_headlines_are_not_joined_word_by_word(spark):
    """Texts that share a word are compared inside a task; a join would make a row of each such pair."""
    plan = physical(SP.link_posts_to_news(spark, data_dir("sf0.001")))
    assert "FlatMapCoGroupsInArrow" in plan and "array_intersect" not in plan
