"""Decoding of topic messages, including malformed ones (all values are made up for the tests)."""

import datetime as dt

from tickstream.operators import messages as M
from tickstream.schemas import TOPIC_LOG

T0 = dt.datetime(2024, 1, 5, 12, 0, tzinfo=dt.timezone.utc)


def log(spark, topic, values):
    rows = [(None, v, topic, 0, i, T0 + dt.timedelta(seconds=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_LOG)


def enc(s):
    return None if s is None else bytearray(s.encode("utf-8")) if isinstance(s, str) else bytearray(s)


def test_price_decoding_rules(spark):
    values = [
        '{"symbol": "IBM", "date": "2024-01-03", "open": 10.5, "close": 11.25, "volume": 3}',
        '{"symbol": "A", "price": "1.5"}',
        '{"Symbol": "A", "price": 1}',
        "{bad", "", None, '[{"symbol": "A"}]', b"\xff\xfe",
        '{"symbol": "A", "price": 123.456789}',
    ]
    lg = log(spark, "stock_prices", [enc(v) for v in values])
    strict = {r.offset: (r.symbol, r.price) for r in M.prices(lg, fallback_close=False).collect()}
    loose = {r.offset: (r.symbol, r.price) for r in M.prices(lg).collect()}
    assert strict[0] == ("IBM", None) and loose[0] == ("IBM", 11.25)
    assert loose[1] == ("A", None) and loose[2] == (None, 1.0)
    for off in (3, 4, 5, 6, 7):
        assert loose[off] == (None, None)
    assert abs(loose[8][1] - 123.456787) < 1e-5
    assert len(loose) == len(values)


def test_headline_aliases(spark):
    values = ['{"title": "Shares gain", "source": "Wire"}', '{"headline": "H", "title": "T"}', '{"title": 5}']
    got = {r.offset: r.headline for r in M.headlines(log(spark, "stock_news", [enc(v) for v in values])).collect()}
    assert got == {0: "Shares gain", 1: "H", 2: None}


def test_kinds_and_classes(spark):
    values = [None, "", b"\xc3\x28", "{bad", "[1]", "7", '{"b": 1, "a": 2, "B": 3}']
    lg = log(spark, "stock_prices", [enc(v) for v in values])
    kinds = {r.offset: (r.kind, r.fields) for r in M.schemaless(lg).collect()}
    assert [kinds[i][0] for i in range(7)] == ["null_value", "invalid", "invalid", "invalid", "array", "scalar", "object"]
    assert kinds[6][1] == ["B", "a", "b"]
    (rep,) = M.invalid_report(M.classified(lg)).collect()
    assert (rep.null_value, rep.empty_value, rep.bad_utf8, rep.not_json, rep.not_object, rep.objects) == (1, 1, 1, 1, 2, 1)


def test_monitor_renders_every_message(spark):
    lg = log(spark, "stock_news", [enc('{"a": 1}'), enc(b"\xff"), enc(""), None])
    lines = {r.offset: r.line for r in M.monitor_lines(lg).collect()}
    assert lines == {
        0: 'Topic: stock_news, Message: {"a": 1}',
        1: "Topic: stock_news, Message: �",
        2: "Topic: stock_news, Message: ",
        3: "Topic: stock_news, Message: null",
    }


def test_late_messages_across_blocks(spark):
    stamps = [0, 10, 5, 20, 30, 25, 40]
    rows = [(None, None, "t", 0, i, T0 + dt.timedelta(seconds=s)) for i, s in enumerate(stamps)]
    lg = spark.createDataFrame(rows, TOPIC_LOG)
    for block in (2, 3, 1 << 16):
        late = {r.offset: r.lateness_seconds for r in M.late_messages(lg, block=block).collect()}
        assert late == {2: 5.0, 5: 5.0}


def test_replacement_of_invalid_bytes_matches_python(spark):
    # Made-up corrupted message bytes for the test.
    raw = [b"\xff\xfe{\"symbol\": \"\xc3(\"}", b"ok \xe2\x82", "café".encode(), b""]
    lg = log(spark, "stock_news", [enc(v) for v in raw])
    got = {r.offset: r.text for r in lg.select("offset", M.value_text("value").alias("text")).collect()}
    assert got == {i: v.decode("utf-8", errors="replace") for i, v in enumerate(raw)}
