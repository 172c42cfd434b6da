"""Publishing to a topic log folder: exact values, every message once, replays included."""

import json

from pyspark.sql import functions as F

from tickstream.operators import messages as M
from tickstream.sinks import topics as P


def records(spark, n, start=0):
    rows = [(i, f"S{i}", None if i % 3 == 0 else 1.5 * i) for i in range(start, start + n)]
    return spark.createDataFrame(rows, "id long, symbol string, close double")


def test_messages_keep_their_values_and_topics(spark, tmp_path):
    rows = records(spark, 10)
    msgs = P.messages(rows, "a", ["symbol", "close"], F.col("id")).unionByName(P.messages(rows, "b", ["symbol"], F.col("id")))
    P.publish_to_log(msgs, str(tmp_path))
    found = P.read_log(spark, str(tmp_path)).select("topic", P.header("record_key").alias("key"), M.value_text("value").alias("value")).collect()
    values = {(r.topic, r.key): json.loads(r.value) for r in found}
    assert len(found) == len(values) == 20
    assert values["a", "3"] == {"symbol": "S3", "close": None}
    assert values["a", "4"] == {"symbol": "S4", "close": 6.0}
    assert values["b", "4"] == {"symbol": "S4"}
    assert {p.name for p in (tmp_path / "epoch=0").iterdir() if p.is_dir()} == {"topic=a", "topic=b"}


def test_replayed_epoch_is_published_once(spark, tmp_path):
    for epoch, rows in ((0, records(spark, 5)), (1, records(spark, 4, 5)), (1, records(spark, 4, 5))):
        P.publish_to_log(P.messages(rows, "t", ["symbol", "close"], F.col("id")), str(tmp_path), epoch_id=epoch)
    keys = [r.key for r in P.read_log(spark, str(tmp_path)).select(P.header("record_key").alias("key")).collect()]
    assert sorted(keys) == [str(i) for i in range(9)]
