"""Quote ingest rules on hand-built responses (all values are made up for the tests)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tickstream.operators import quotes as Q
from tickstream.schemas import QUOTE_RESPONSES

T0 = dt.datetime(2024, 1, 5, 12, 0, tzinfo=dt.timezone.utc)


def bar(o="10.5", h="12.0", lo="10.0", c="11.25", v="3000000000", drop=()):
    b = {"1. open": o, "2. high": h, "3. low": lo, "4. close": c, "5. volume": v}
    return {k: x for k, x in b.items() if k not in drop}


def body(series):
    return json.dumps({"Meta Data": {"2. Symbol": "X"}, "Time Series (Daily)": series})


SAMPLE = {"2024-01-03": bar(), "2024-01-02": bar("9.0", "10.75", "8.5", "10.5", "1200")}


def responses(spark, rows):
    data = [(i, sym, T0 + dt.timedelta(minutes=i), b) for i, (sym, b) in enumerate(rows, start=1)]
    return spark.createDataFrame(data, QUOTE_RESPONSES)


def classify(spark, rows):
    out = Q.classify_responses(responses(spark, rows)).orderBy("response_id").collect()
    return {r.response_id: r for r in out}


def test_latest_bar_whatever_the_entry_order(spark):
    reversed_series = dict(reversed(list(SAMPLE.items())))
    got = classify(spark, [("IBM", body(SAMPLE)), ("IBM", body(reversed_series))])
    for r in got.values():
        assert r.reason is None
        assert (r.date, r.close, r.volume) == ("2024-01-03", 11.25, 3000000000)


def test_rejected_envelopes(spark):
    rows = [
        ("A", '{"Note": "limit"}'),
        ("A", body({})),
        ("A", body(None)),
        ("A", '{"Time Series (Daily)": {"2024-01-0'),  # truncated body
        ("A", "[1, 2]"),
        ("", body(SAMPLE)),
    ]
    got = classify(spark, rows)
    assert all(r.reason is not None for r in got.values())


def test_bad_latest_bar_rejects_without_fallback(spark):
    rows = [
        ("A", body({"2024-01-03": bar(c="n/a"), "2024-01-02": bar()})),
        ("A", body({"2024-01-03": bar(drop=("4. close",)), "2024-01-02": bar()})),
        ("A", body({"2024-01-03": bar(v="1.5"), "2024-01-02": bar()})),
        ("A", body({"2024-01-03": bar(), "2024-01-02": bar(c="n/a")})),
    ]
    got = classify(spark, rows)
    assert [got[i].reason is None for i in (1, 2, 3, 4)] == [False, False, False, True]


def test_symbol_rules(spark):
    got = classify(spark, [(None, body(SAMPLE)), ("", body(SAMPLE)), ("ibm", body(SAMPLE)), (" X ", body(SAMPLE))])
    assert got[1].symbol == "IBM" and got[1].reason is None
    assert got[2].reason is not None
    assert got[3].symbol == "ibm" and got[4].symbol == " X "


def test_same_body_twice_gives_two_bars(spark):
    bars = Q.accepted_bars(Q.classify_responses(responses(spark, [("A", body(SAMPLE))] * 2)))
    assert bars.count() == 2


def test_explode_keeps_bad_values_as_null(spark):
    rows = [("A", body({"2024-01-03": bar(c="n/a"), "2024-01-02": bar()}))]
    out = {r.date: r for r in Q.explode_daily_bars(responses(spark, rows)).collect()}
    assert out["2024-01-03"].close is None and out["2024-01-03"].is_latest
    assert out["2024-01-02"].close == 11.25 and not out["2024-01-02"].is_latest


def test_history_newest_response_wins(spark):
    older = body({"2024-01-03": bar(c="11.0")})
    newer = body({"2024-01-03": bar(c="12.0")})
    entries = Q.explode_daily_bars(responses(spark, [("A", older), ("A", newer)]))
    (row,) = Q.merge_bar_history(entries).collect()
    assert (row.close, row.n_responses) == (12.0, 2)


def test_classification_is_row_local(spark):
    """Validation and latest-bar pick run without a shuffle."""
    plan = Q.classify_responses(responses(spark, [("A", body(SAMPLE))]))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_rejects_and_bars_partition_the_responses(spark):
    rows = [("A", body(SAMPLE)), ("A", '{"Note": "x"}'), ("", body(SAMPLE)), (None, body(SAMPLE))]
    c = Q.classify_responses(responses(spark, rows))
    ids_ok = {r.response_id for r in Q.accepted_bars(c).collect()}
    ids_bad = {r.record_id for r in Q.rejects(c).collect()}
    assert ids_ok.isdisjoint(ids_bad) and ids_ok | ids_bad == {1, 2, 3, 4}
    assert Q.rejects(c).where(F.col("details").isNull()).count() == 0


def test_history_upsert_in_two_batches_equals_one_merge(spark, tmp_path):
    from tickstream.plans.quotes import upsert_bar_history

    first = [
        ("A", body({"2024-01-02": bar(c="10.0"), "2024-01-03": bar(c="11.0")})),
        ("B", body({"2024-01-02": bar(c="5.0")})),
    ]
    second = [
        ("A", body({"2024-01-03": bar(c="12.0"), "2024-01-04": bar(c="n/a")})),
        ("B", body({"2024-01-02": bar(c="6.0"), "2024-01-05": bar(c="7.0")})),
    ]
    all_rows = responses(spark, first + second)
    once = {(r.symbol, r.date): (r.close, r.n_responses) for r in Q.merge_bar_history(Q.explode_daily_bars(all_rows)).collect()}
    history = str(tmp_path / "history")
    ids = all_rows.orderBy("response_id").collect()
    upsert_bar_history(spark, history, spark.createDataFrame(ids[:2], all_rows.schema))
    merged = upsert_bar_history(spark, history, spark.createDataFrame(ids[2:], all_rows.schema))
    twice = {(r.symbol, r.date): (r.close, r.n) for r in merged.collect()}
    assert twice == once
    repeated = upsert_bar_history(spark, history, spark.createDataFrame(ids[2:], all_rows.schema))
    assert {(r.symbol, r.date): (r.close, r.n) for r in repeated.collect()} == once
    assert once[("A", "2024-01-03")] == (12.0, 2) and ("A", "2024-01-04") not in once
