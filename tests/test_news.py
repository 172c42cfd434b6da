"""News ingest rules on hand-built responses (all values are made up for the tests)."""

import datetime as dt
import json

from tickstream.operators import news as N
from tickstream.schemas import NEWS_RESPONSES

T0 = dt.datetime(2024, 1, 5, 12, 0, tzinfo=dt.timezone.utc)


def article(i, drop=(), **over):
    a = {"source": {"id": None, "name": "Example Wire"}, "title": f"Shares gain {i}", "url": f"https://example.com/a/{i}",
         "publishedAt": "2024-01-03T14:00:00Z"}
    a.update(over)
    return {k: v for k, v in a.items() if k not in drop}


def responses(spark, bodies):
    return spark.createDataFrame([(i, "stocks", T0, b) for i, b in enumerate(bodies, start=1)], NEWS_RESPONSES)


def run(spark, bodies):
    c = N.classify_responses(responses(spark, bodies))
    rows = N.accepted_articles(c).collect()
    rejected = {r.record_id for r in N.rejects(c).collect()}
    return rows, rejected


def body(articles):
    return json.dumps({"status": "ok", "articles": articles})


def test_first_five_only(spark):
    rows, rejected = run(spark, [body([]), body([article(i) for i in range(3)]), body([article(i) for i in range(7)])])
    counts = {}
    for r in rows:
        counts[r.response_id] = counts.get(r.response_id, 0) + 1
    assert counts == {2: 3, 3: 5} and not rejected


def test_all_or_nothing_among_the_first_five(spark):
    second_bad = [article(0), article(1, drop=("url",))] + [article(i) for i in range(2, 6)]
    sixth_bad = [article(i) for i in range(5)] + [article(5, drop=("url",))]
    rows, rejected = run(spark, [body(second_bad), body(sixth_bad)])
    assert rejected == {1} and {r.response_id for r in rows} == {2}


def test_null_versus_absent(spark):
    rows, rejected = run(
        spark,
        [body([article(0, title=None)]), body([article(0, source=None)]), body([article(0, source={"id": "x"})]),
         body([article(0, source={"name": None})])],
    )
    assert rejected == {2, 3}
    by_id = {r.response_id: r for r in rows}
    assert by_id[1].title is None and by_id[4].source is None


def test_envelope_rejects(spark):
    rows, rejected = run(spark, ['{"status": "error"}', '{"articles": "none"}', '{"articles": [', "null"])
    assert rejected == {1, 2, 3, 4} and not rows


def test_text_is_kept_exactly(spark):
    title = "  Ünïcode headline / with slash 🚀 "
    rows, _ = run(spark, [body([article(0, title=title)])])
    assert rows[0].title == title and rows[0].position == 1


def test_explode_articles_reports_completeness(spark):
    out = N.explode_articles(responses(spark, [body([article(0), article(1, drop=("url",)), 5])])).collect()
    assert [(r.position, r.has_all_keys, r.url is None) for r in sorted(out)] == [(1, True, False), (2, False, True)]
