"""The feed service over a small made-up log that grows while it runs and while it is down."""

from test_streaming import LEXICON, land, news_rows, price_rows, source
from tickstream.schemas import TOPIC_LOG
from tickstream.streaming import jobs as S
from tickstream.streaming import service


def test_every_message_is_accounted_for_across_a_restart(spark, tmp_path, capfd):
    landing, folder, got = str(tmp_path / "landing"), str(tmp_path / "service"), {}
    words = spark.createDataFrame(LEXICON, "term string, polarity string")
    # Copies land in later parts, one message is not JSON and one headline is missing.
    bad = [(None, bytearray(b"{bad"), "stock_prices", 0, 500, None)]
    parts = [price_rows(0, 6) + news_rows(0, ["Gain", None]), price_rows(0, 8) + bad, news_rows(1, ["Loss"]) + news_rows(5, ["Loss"]), price_rows(20, 3)]

    def start():
        writer = lambda batch, epoch: got.update({epoch: [(r.partition, r.offset) for r in batch.collect()]})
        return service.start_service(source(spark, landing), words, folder, price_writer=writer)

    land(spark, parts[0], landing, 0)
    running = start()
    service.catch_up(running)
    land(spark, parts[1], landing, 1)
    service.stop_service(running)
    assert not any(query.isActive for query in running)
    land(spark, parts[2], landing, 2)
    running = start()
    service.catch_up(running)
    capfd.readouterr()
    land(spark, parts[3], landing, 3)
    service.stop_service(running)

    sent = [place for batch in got.values() for place in batch]
    assert len(sent) == len(set(sent)) == 12
    log = spark.createDataFrame([row for part in parts for row in part], TOPIC_LOG)
    rows = {(r.job, r.topic, r.partition): (r.messages, r.delivered, r.repeated) for r in service.account(spark, log, folder).collect()}
    assert rows == {
        ("prices", "stock_prices", 0): (7, 7, 0), ("prices", "stock_prices", 1): (5, 5, 0), ("sentiment", "stock_news", 0): (3, 3, 0),
        ("monitor", "stock_prices", 0): (7, 7, 0), ("monitor", "stock_prices", 1): (5, 5, 0), ("monitor", "stock_news", 0): (3, 3, 0),
    }
    assert S.read_sentiment(spark, S.sentiment_table(f"{folder}/stock_news_sentiment")).count() == 2


def test_account_tells_lost_and_repeated_messages(spark, tmp_path):
    """Receipts made up for the test: one message is missing and one was handed over twice."""
    for job, topics in service.JOBS.items():
        sent = [(topics[0], 0, 1), (topics[0], 0, 2), (topics[0], 0, 2)]
        spark.createDataFrame(sent, "topic string, partition int, offset long").write.parquet(str(tmp_path / "receipts" / job / "epoch=0"))
    log = spark.createDataFrame([(t, 0, o) for t in ("stock_prices", "stock_news") for o in (1, 1, 2, 3)], "topic string, partition int, offset long")
    rows = service.account(spark, log, str(tmp_path)).where("job = 'prices'").collect()
    assert [(r.messages, r.delivered, r.repeated) for r in rows] == [(3, 2, 1)]
