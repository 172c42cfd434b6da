"""Studies of news and prices against brute force over small made-up rows; their SQL is compared elsewhere."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from oracle import data_dir
from tickstream.operators import asof, backtest, classifier, overlap, patterns
from tickstream.plans import studies

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def plain_impact(named, prices):
    out = []
    for partition, offset, at, symbol in named:
        own = sorted((t, p, o, price) for s, t, p, o, price in prices if s == symbol)
        before = [price for t, _, _, price in own if t <= at]
        after = [price for t, _, _, price in own if at < t <= at + dt.timedelta(hours=24)]
        out.append((partition, offset, symbol, before[-1] if before else None, after[-1] if after else None))
    return sorted(out)


def test_price_impact_equals_brute_force(spark, tmp_path):
    """Hours without prices, equal instants, and the borders of the day after."""
    pick = random.Random(5)
    moment = lambda: T0 + dt.timedelta(minutes=30 * pick.randrange(300))
    prices = [(pick.choice("AB"), moment(), i % 2, i, float(i)) for i in range(60)]
    named = [(0, i, moment(), pick.choice("ABC")) for i in range(80)]
    got = asof.price_impact(
        spark.createDataFrame(named, "partition int, offset long, timestamp timestamp, symbol string"),
        spark.createDataFrame(prices, "symbol string, timestamp timestamp, partition int, offset long, price float"), str(tmp_path),
    ).collect()
    assert sorted((r.partition, r.offset, r.symbol, r.price_before, r.price_after) for r in got) == plain_impact(named, prices)
    for r in got:
        assert r.change == (None if None in (r.price_before, r.price_after) or not r.price_before else r.price_after / r.price_before - 1)


def plain_slides(closes):
    """Slides by definition, bar by bar."""
    found, start = [], 0
    while start is not None:
        top = next((i for i in range(start, len(closes) - 3) if closes[i] > closes[i + 1] > closes[i + 2] > closes[i + 3]), None)
        if top is None:
            break
        end = next((i for i in range(top + 1, len(closes)) if closes[i] >= closes[top]), None)
        inside = closes[top : len(closes) if end is None else end + 1]
        found.append((top, top + inside.index(min(inside)), end))
        start = end
    return found


def test_slides_equal_brute_force(spark):
    pick = random.Random(1)
    for _ in range(500):
        closes = [pick.randrange(8) for _ in range(pick.randrange(30))]
        assert patterns.slides(np.array(closes, float)) == plain_slides(closes)
    bars = [("A", f"2024-01-{d:02}", c) for d, c in enumerate([5.0, 4.0, 3.0, 2.0, 5.0, 4.0, 3.0, 1.0], 1)] + [("B", "2024-01-01", 1.0)]
    got = patterns.price_slides(spark.createDataFrame(bars, "symbol string, date string, close double").repartition(3)).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == [
        ("A", "2024-01-01", "2024-01-04", "2024-01-05", pytest.approx(-0.6), 4), ("A", "2024-01-05", "2024-01-08", None, pytest.approx(-0.8), 3)
    ]


def test_backtest_compounds_positions(spark):
    """Two days lead to one bar, news that evens out and a bar without a return give no position."""
    news = [
        ("A", 3, 1, "2024-01-02", 0.1), ("A", 0, 3, "2024-01-02", 0.1), ("B", 2, 1, "2024-01-02", 0.3),
        ("A", 1, 1, "2024-01-03", 9.0), ("B", 1, 0, "2024-01-03", None), ("A", 0, 2, "2024-01-04", 0.5), ("B", 1, 0, "2024-01-05", -1.2), ("A", 1, 0, "2024-01-06", 1.0),
    ]
    table = spark.createDataFrame(news, "symbol string, positive long, negative long, next_date string, next_ret double")
    got = sorted(map(tuple, backtest.compounded(backtest.positions(table)).collect()))
    equity = np.cumprod([1.1, 0.5, -0.2, 2.0])
    assert got == [
        ("2024-01-02", 1, 1, pytest.approx(0.1), pytest.approx(equity[0])), ("2024-01-04", 0, 1, pytest.approx(-0.5), pytest.approx(equity[1])),
        ("2024-01-05", 1, 0, pytest.approx(-1.2), pytest.approx(equity[2])), ("2024-01-06", 1, 0, pytest.approx(1.0), pytest.approx(equity[3])),
    ]


def test_backtest_trades_the_bars_after_the_news(spark):
    rows = studies.sentiment_backtest(spark, data_dir("sf0.01")).orderBy("date").collect()
    assert rows and all(r.longs + r.shorts > 0 for r in rows)
    assert [r.equity for r in rows] == pytest.approx(np.cumprod([1 + r.ret for r in rows]))


def test_overlap_of_many_headlines(spark):
    """Beyond the exact range, both counts stay within 5% of all headlines."""
    rows = spark.range(60_000).selectExpr(
        "concat('headline ', id % 40000) AS headline", "CASE WHEN id < 30000 THEN 'a' ELSE 'b' END AS source",
        "timestamp_seconds(1704067200 + id % 20 * 86400) AS timestamp",
    )
    found = overlap.monthly_overlap(overlap.daily_sketches(rows)).collect()
    assert len(found) == 1 and found[0].shared == pytest.approx(20_000, abs=2_000) and found[0].total == pytest.approx(40_000, rel=0.05)


def test_classifier_learns_the_word_list_and_is_saved(spark, tmp_path):
    tables, folder = data_dir("sf0.01"), str(tmp_path / "classifier")
    labels = {r.headline: r for r in studies.train_headline_classifier(spark, tables, folder).collect()}
    known = spark.read.parquet(f"{folder}/headlines").where("split = 'test'").collect()
    right = sum((labels[r.headline].sentiment == "POSITIVE") == (r.label == 1) for r in known)
    assert len(known) > 100 and right >= 0.9 * len(known)
    saved = PipelineModel.load(f"{folder}/model")
    made_up = spark.createDataFrame([(h,) for h in labels][:50], "headline string")
    upper = made_up.selectExpr("upper(headline) AS headline")
    one, two = ([r.sentiment for r in classifier.predict(saved, df).collect()] for df in (made_up, upper))
    assert one == two
