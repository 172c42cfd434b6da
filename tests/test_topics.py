"""Story clustering separates clearly different stories (headlines made up for the test)."""

import datetime as dt

from tickstream.operators import topics as TC

T0 = dt.datetime(2024, 5, 1, 9, tzinfo=dt.timezone.utc)
MERGER = ["Orbex Plenta merger", "Orbex Plenta merger deal", "Orbex Plenta merger talks",
          "Plenta Orbex merger deal talks", "Orbex merger Plenta"]
STORM = ["Storm refinery coast", "Coast refinery storm shut", "Storm coast refinery fire",
         "Refinery storm coast shut fire", "Coast storm refinery"]


def test_two_stories_two_topics(spark):
    heads = spark.createDataFrame([(h,) for h in MERGER + STORM], "headline string")
    assigned = {r.headline: r.topic for r in TC.assign_topics(heads, k=2).collect()}
    merger = {assigned[h] for h in MERGER}
    storm = {assigned[h] for h in STORM}
    assert len(merger) == 1 and len(storm) == 1 and merger != storm


def test_daily_shares_sum_to_one(spark):
    heads = spark.createDataFrame([(h,) for h in MERGER + STORM], "headline string")
    assigned = TC.assign_topics(heads, k=2)
    rows = [(h, T0 + dt.timedelta(hours=i)) for i, h in enumerate(MERGER * 2 + STORM)]
    msgs = spark.createDataFrame(rows, "headline string, timestamp timestamp")
    daily = TC.daily_topics(msgs, assigned).collect()
    assert abs(sum(r.share for r in daily) - 1.0) < 1e-9
    assert sorted(r.messages for r in daily) == [5, 10]
    labels = {r.topic: r.top_terms for r in TC.topic_labels(assigned).collect()}
    assert any("merger" in t for t in labels.values()) and any("storm" in t for t in labels.values())
