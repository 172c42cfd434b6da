"""Streaming jobs: stream and batch agree, restarts lose or repeat nothing, error policies hold.

The tests land small made-up logs in parts under a temporary folder.
"""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from jobs import job
from tickstream.operators import messages as M
from tickstream.schemas import TOPIC_LOG
from tickstream.streaming import feeds
from tickstream.streaming import jobs as S

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
LEXICON = [("gain", "positive"), ("loss", "negative")]


def price_rows(start, n, copies=()):
    rows = []
    for i in range(start, start + n):
        msg = {"symbol": f"S{i % 3}", "date": "2024-03-01", "open": 1.0, "high": 2.0, "low": 0.5, "close": 1.5 + i, "volume": 7}
        rows.append((None, bytearray(json.dumps(msg).encode()), "stock_prices", i % 2, i, T0 + dt.timedelta(minutes=i)))
    return rows + [rows[c - start] for c in copies]


def news_rows(start, heads):
    return [
        (None, bytearray(json.dumps({"title": h, "source": f"W{i}"}).encode()) if h is not None else None,
         "stock_news", 0, start + i, T0 + dt.timedelta(minutes=start + i))
        for i, h in enumerate(heads)
    ]


def land(spark, rows, landing, index):
    spark.createDataFrame(rows, TOPIC_LOG).coalesce(1).write.parquet(os.path.join(landing, f"part-{index}"))


def source(spark, landing, per_trigger=None):
    return S.feed_log_stream(spark, os.path.join(landing, "*"), max_files_per_trigger=per_trigger)


def batch_prices(spark, rows):
    return sorted(tuple(r) for r in M.prices(spark.createDataFrame(rows, TOPIC_LOG)).drop("timestamp").collect())


def stored(spark, table):
    return sorted(tuple(r) for r in S.read_prices(spark, table).collect())


def test_price_job_resumes_after_stop(spark, tmp_path):
    landing, table, ckpt = (str(tmp_path / x) for x in ("landing", "table", "ckpt"))
    first, second = price_rows(0, 10, copies=(3,)), price_rows(10, 10, copies=(12, 12))
    land(spark, first, landing, 1)
    S.await_all(S.start_price_job(S.price_stream(source(spark, landing)), table, ckpt))
    land(spark, second, landing, 2)
    S.await_all(S.start_price_job(S.price_stream(source(spark, landing)), table, ckpt))
    assert stored(spark, table) == batch_prices(spark, first + second)
    assert len(stored(spark, table)) == 20


def test_copies_count_once_however_late_they_land(spark, tmp_path):
    landing, table, ckpt = (str(tmp_path / x) for x in ("landing", "table", "ckpt"))
    first = price_rows(8190, 6)
    for i, rows in enumerate([first, price_rows(0, 3), first + price_rows(9000, 2)]):
        land(spark, rows, landing, i)
        S.await_all(S.start_price_job(S.price_stream(source(spark, landing)), table, ckpt))
    assert len(stored(spark, table)) == spark.read.parquet(table).count() == 11


def test_a_writer_gets_every_price_batch_once(spark, tmp_path):
    landing, ckpt, got = str(tmp_path / "landing"), str(tmp_path / "ckpt"), []
    writer = lambda batch, epoch: got.extend((epoch, r.offset) for r in batch.collect())
    for i in range(2):
        land(spark, price_rows(5 * i, 5), landing, i)
        S.await_all(S.start_price_job(S.price_stream(source(spark, landing)), "", ckpt, writer=writer))
    assert sorted(o for _, o in got) == list(range(10))


def test_feed_jobs_go_on_in_the_same_folder(spark, tmp_path):
    tables, folder = tmp_path / "tables", str(tmp_path / "out")
    spark.createDataFrame(price_rows(0, 6) + news_rows(0, ["Gain", None]), TOPIC_LOG).coalesce(1).write.parquet(str(tables / "feed_log.parquet"))
    log = next((tables / "feed_log.parquet").glob("part-*.parquet"))
    for part in ("a", "b"):
        # The later folder holds the same messages again: copies that land after the first run.
        (tables / part).mkdir()
        (tables / part / "feed_log.parquet").write_bytes(log.read_bytes())
        lines = feeds.monitor_topics(spark, str(tables / "[ab]"), folder=folder)
        assert lines.count() == 8
        assert feeds.stream_prices(spark, str(tables / "[ab]"), folder=folder + "-prices").count() == 6
    assert "Topic: stock_news, Message: null" in {r.line for r in lines.collect()}


def land_in_files(spark, folder):
    """Tables with a made-up log that landed as a folder of several files."""
    post = json.dumps({"subreddit": "stocks", "title": "Gain?"}).encode()
    rows = price_rows(0, 6) + news_rows(0, ["Gain", None]) + [(None, bytearray(post), "stock_reddit", 0, 0, T0)]
    rows.append((*price_rows(6, 1)[0][:5], T0 + dt.timedelta(days=150)))
    tables = {
        "feed_log": spark.createDataFrame(rows, TOPIC_LOG).repartition(3),
        "sentiment_lexicon": spark.createDataFrame(LEXICON, "term string, polarity string"),
        "sentiment_model": spark.createDataFrame(
            [(t, [1.0]) for t in ("[QUERY]", "[OUTPUT]", "[CLS]", "[UNK]")], "token string, vector array<double>"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return str(folder)


#: Rows that each job makes of the log in several files.
ROWS = {
    "forum_sessions": 1,
    "monitor_topics": 10,
    "latest_price_per_symbol_stream": 3,
    "project_sentiment_doc": 1,
    "read_topic_earliest": 10,
    "read_topic_latest": 1,
    "run_feed_service": 2,
    "sliding_price_average": 16,
    "stream_prices": 7,
    "stream_sentiment": 1,
    "stream_sentiment_lexicon": 1,
    "windowed_message_counts": 5,
}


@pytest.mark.parametrize("name", ROWS)
def test_jobs_stream_a_log_in_several_files(spark, tmp_path, name):
    assert job(name)(spark, land_in_files(spark, tmp_path)).count() == ROWS[name]


def test_failed_batch_is_replayed_once(spark, tmp_path):
    landing, table, ckpt = (str(tmp_path / x) for x in ("landing", "table", "ckpt"))
    parts = [price_rows(0, 5), price_rows(5, 5), price_rows(10, 5)]
    for i, rows in enumerate(parts):
        land(spark, rows, landing, i)

    def fail_second(batch, epoch_id):
        if epoch_id == 1:
            raise RuntimeError("sink write fails (made up for the test)")

    q = S.start_price_job(S.price_stream(source(spark, landing, 1)), table, ckpt, before_write=fail_second)
    with pytest.raises(Exception):
        q.awaitTermination()
    S.await_all(S.start_price_job(S.price_stream(source(spark, landing, 1)), table, ckpt))
    assert stored(spark, table) == batch_prices(spark, [r for p in parts for r in p])


def test_quarantine_keeps_the_stream_going(spark, tmp_path):
    landing, table, ckpt, quarantine = (str(tmp_path / x) for x in ("landing", "table", "ckpt", "q"))
    parts = [price_rows(0, 5), price_rows(5, 5), price_rows(10, 5)]
    for i, rows in enumerate(parts):
        land(spark, rows, landing, i)

    def fail_second(batch, epoch_id):
        if epoch_id == 1:
            raise RuntimeError("sink write fails (made up for the test)")

    q = S.start_price_job(
        S.price_stream(source(spark, landing, 1)), table, ckpt, on_error="quarantine", quarantine_dir=quarantine,
        before_write=fail_second,
    )
    S.await_all(q)
    written = {r.epoch for r in spark.read.parquet(table).select("epoch").distinct().collect()}
    assert written == {0, 2}
    assert spark.read.parquet(quarantine).count() == 5


def test_sentiment_upsert_last_write_wins_and_replay_is_idempotent(spark, tmp_path):
    landing, ckpt, rejects = (str(tmp_path / x) for x in ("landing", "ckpt", "rejects"))
    table = S.sentiment_table(str(tmp_path / "docs"))
    lexicon = spark.createDataFrame(LEXICON, "term string, polarity string")
    land(spark, news_rows(0, ["Gain ahead", "Q1/Q2 results", "  ", "gain ahead"]), landing, 0)
    land(spark, news_rows(10, ["Gain ahead", None, "Big loss"]), landing, 1)

    def fail_second(batch, epoch_id):
        if epoch_id == 1:
            raise RuntimeError("sink write fails (made up for the test)")

    def start(hook=None):
        heads = S.headline_stream(source(spark, landing, 1))
        return S.start_sentiment_job(heads, lexicon, table, rejects, ckpt, before_write=hook)

    with pytest.raises(Exception):
        start(fail_second).awaitTermination()
    S.await_all(start())
    got = {r.headline: (r.sentiment, r.source, r.offset) for r in S.read_sentiment(spark, table).collect()}
    assert got == {
        "Gain ahead": ("POSITIVE", "W0", 10),
        "gain ahead": ("POSITIVE", "W3", 3),
        "Q1/Q2 results": ("POSITIVE", "W1", 1),
        "Big loss": ("NEGATIVE", "W2", 12),
    }
    assert spark.read.parquet(rejects).count() == 2


def test_windowed_counts_equal_batch(spark, tmp_path):
    landing = str(tmp_path / "landing")
    rows = price_rows(0, 30, copies=(4,))
    land(spark, rows, landing, 0)
    table = S.T.KeyedTable(str(tmp_path / "t"), ["topic", "window_start"], ["_epoch"], ["topic", "window_start", "messages", "_epoch"])
    msgs = S.distinct_stream(source(spark, landing))
    agg = msgs.groupBy("topic", F.window("timestamp", "5 minutes").alias("w")).agg(F.count("*").alias("messages"))
    agg = agg.select("topic", F.col("w.start").alias("window_start"), "messages")
    S.await_all(S.start_update_aggregate(agg, table, str(tmp_path / "ckpt"), "counts_test"))
    got = sorted((r.window_start, r.messages) for r in table.read(spark).collect())
    assert [m for _, m in got] == [5] * 6


def test_keyed_table_keeps_last_writes(spark, tmp_path):
    table = S.T.KeyedTable(str(tmp_path / "kt"), "k", ["ts"], ["k", "v", "ts"])
    table.upsert(spark.createDataFrame([("a", 1, 1), ("b", 1, 1), ("a", 2, 2)], "k string, v int, ts int"), 0)
    table.upsert(spark.createDataFrame([("b", 3, 5), ("c", 1, 1), ("a", 9, 0)], "k string, v int, ts int"), 1)
    for _ in range(2):
        table.upsert(spark.createDataFrame([("c", 4, 7)], "k string, v int, ts int"), 2)
        assert sorted(tuple(r) for r in table.read(spark).collect()) == [("a", 2, 2), ("b", 3, 5), ("c", 4, 7)]


def test_kafka_options():
    from tickstream.sources.topics import kafka_options

    opts = kafka_options("broker:9092", ["stock_prices", "stock_news"], {"stock_prices": {0: 11, 1: 4}}, 1000, 64)
    assert opts["subscribe"] == "stock_prices,stock_news"
    assert json.loads(opts["startingOffsets"]) == {"stock_prices": {"0": 11, "1": 4}}
    assert opts["maxOffsetsPerTrigger"] == "1000" and opts["minPartitions"] == "64"
