"""Index, bar versions, links, forecasts and event studies against plain definitions over made-up rows."""

import datetime as dt
import math
import random
import re

import pytest
from pyspark.ml import PipelineModel

from oracle import data_dir
from tickstream.operators import events, forecast, index, linking, revisions
from tickstream.plans import studies

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
ENTRY = "symbol string, date string, open double, high double, low double, close double, volume long, requested_at timestamp, response_id long"


def plain_versions(entries):
    """Versions by definition, entry by entry."""
    out = []
    for key in sorted({e[:2] for e in entries}):
        newest = {}
        for e in sorted((e for e in entries if e[:2] == key), key=lambda e: e[7:]):
            newest[e[7]] = e[2:7]
        starts = [(at, bar) for i, (at, bar) in enumerate(newest.items()) if i == 0 or bar != list(newest.values())[i - 1]]
        ends = [at for at, _ in starts[1:]] + [None]
        out += [(*key, i + 1, *bar, at, end) for i, ((at, bar), end) in enumerate(zip(starts, ends))]
    return out


def test_versions_do_not_depend_on_the_order_of_merges(spark, tmp_path):
    """Late responses split versions, equal instants and repeated merges change nothing, and a value may be missing."""
    pick = random.Random(3)
    entries = [
        (pick.choice("AB"), pick.choice(["2024-01-31", "2024-02-01", "undated"]), 1.0, pick.choice([None, 2.0]), 1.0, float(pick.randrange(2)), 5,
         T0 + dt.timedelta(hours=7 * pick.randrange(40)), i)
        for i in range(300)
    ]
    want = plain_versions(entries)
    assert max(v[2] for v in want) > 5
    for seed in (1, 2):
        random.Random(seed).shuffle(entries)
        folder = str(tmp_path / str(seed))
        for part in (0, 1, 2, 1):
            rows = spark.createDataFrame(entries[part::3], ENTRY)
            table = revisions.merge(spark, folder, rows, f"part-{part}")
        got = [(*r[:8], *(t and t.astimezone(dt.timezone.utc) for t in r[8:])) for r in table.collect()]
        assert sorted(got, key=lambda r: r[:3]) == want


def test_merge_of_nothing(spark, tmp_path):
    assert revisions.merge(spark, str(tmp_path), spark.createDataFrame([], ENTRY), "none").count() == 0


def test_links_equal_brute_force(spark):
    """Every pair of a post and a headline of the three days before is compared by its words."""
    pick = random.Random(8)
    words = [f"w{i}" for i in range(40)]
    text = lambda: " ".join(pick.choices(words, weights=[1 / (i + 1) for i in range(40)], k=pick.randrange(7)))
    hour = 3_600_000_000
    told = [text() for _ in range(60)]
    news = [(pick.choice(told), pick.randrange(400) * hour) for _ in range(150)] + [(None, 5 * hour), ("!?", 6 * hour)]
    posts = [(f"p{i}", pick.choice([text(), pick.choice(told).upper()]), pick.randrange(400) * hour) for i in range(200)]
    bag = lambda t: set(re.findall("[a-z0-9]+", t.lower()))
    distinct = {h for h, _ in news if h is not None}
    weight = lambda w: math.log((len(distinct) + 1) / (sum(w in bag(h) for h in distinct) + 1))
    weights = {w: weight(w) for w in words}
    total = lambda ws: sum(weights[w] for w in ws)
    want = {}
    for post, title, created in posts:
        near = [total(bag(title) & bag(h)) / (total(bag(title) | bag(h)) or 1) for h, sent in news if h is not None and created - 72 * hour <= sent <= created]
        if near and max(near) >= 0.4:
            want[post] = pytest.approx(max(near))
    found = linking.link_to_earlier(
        spark.createDataFrame(posts, "post_id string, title string, created long"), spark.createDataFrame(news, "headline string, sent long")
    ).collect()
    assert len(want) > 50 and {r.post_id: r.similarity for r in found} == want
    titles = {p: t for p, t, _ in posts}
    for r in found:
        assert total(bag(titles[r.post_id]) & bag(r.headline)) / total(bag(titles[r.post_id]) | bag(r.headline)) == pytest.approx(r.similarity)


def test_links_within_a_split_span(spark, monkeypatch):
    """Posts of one span that are dealt to several tasks each find their headline, the first of equal ones."""
    monkeypatch.setattr(linking, "PART", 7)
    monkeypatch.setattr(linking, "BLOCK", 3)
    # Made-up titles and headlines that all share one word.
    posts = [(f"p{i}", f"acme item{i % 20}", 100 + i) for i in range(40)]
    news = [(f"{start} item{i}", 50) for i in range(20) for start in ("acme", "ACME")] + [("other words", 60), ("acme item3 later", 10**6)]
    found = linking.link_to_earlier(
        spark.createDataFrame(posts, "post_id string, title string, created long"), spark.createDataFrame(news, "headline string, sent long")
    ).collect()
    assert {r.post_id: (r.headline, r.similarity) for r in found} == {f"p{i}": (f"ACME item{i % 20}", pytest.approx(1.0)) for i in range(40)}


def test_index_members_come_from_the_month_before(spark):
    """A month without trades passes on the members before it; volume of the month itself counts for nothing."""
    bars = [
        ("A", "2024-01-02", 10.0, 5), ("B", "2024-01-02", 10.0, 15), ("C", "2024-01-02", 1.0, 1), ("A", "2024-02-01", 11.0, None), ("B", "2024-02-01", 5.0, 0),
        ("C", "2024-02-01", 9.0, None), ("A", "2024-03-01", 22.0, 1), ("C", "2024-03-01", 90.0, 10**6), ("C", "2024-04-01", 99.0, 1),
    ]
    history = spark.createDataFrame(bars, "symbol string, date string, close double, volume long")
    returns = spark.createDataFrame(
        [("A", "2024-02-01", 0.1), ("B", "2024-02-01", -0.5), ("C", "2024-02-01", 8.0), ("A", "2024-03-01", 1.0), ("B", "2024-03-01", None), ("C", "2024-04-01", 0.1)],
        "symbol string, date string, ret double",
    )
    got = [tuple(r) for r in index.level(returns, index.monthly_members(history, size=2)).orderBy("date").collect()]
    first = (50 * 0.1 - 150 * 0.5) / 200
    assert got == [
        ("2024-02-01", 2, pytest.approx(first), pytest.approx(100 * (1 + first))), ("2024-03-01", 1, 1.0, pytest.approx(200 * (1 + first))),
        ("2024-04-01", 1, pytest.approx(0.1), pytest.approx(220 * (1 + first))),
    ]


def test_surges_and_the_bars_around_them(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    mentions = [("A", day(0), 1), ("A", day(27), 9), ("A", day(28), 3), ("B", day(28), 2), ("B", day(30), 3), ("B", day(31), 3), ("C", day(40), 5), ("C", None, 9)]
    table = spark.createDataFrame(mentions, "symbol string, day date, posts long")
    found = {tuple(r) for r in events.surges(table).collect()}
    # 3 posts exceed three times the mean of 10 / 28 a day; so do those of B after 5 / 28.
    assert found == {("A", day(28)), ("B", day(30)), ("B", day(31)), ("C", day(40))}
    bars = spark.createDataFrame([("A", day(28), 1, 0.5), ("A", day(29), 2, None), ("B", day(29), 1, 0.1), ("B", day(33), 2, 0.2), ("C", day(48), 1, 9.0)], "symbol string, day date, place int, excess double")
    around = [tuple(r) for r in events.returns_around(events.surges(table), bars).orderBy("offset").collect()]
    assert around == [(-1, 1, pytest.approx(0.1), pytest.approx(0.1)), (0, 2, pytest.approx(0.35), pytest.approx(0.45))]


def test_forecast_beats_the_last_volume_and_is_saved(spark, tmp_path):
    rows = studies.forecast_volume(spark, data_dir("sf0.01"), str(tmp_path)).collect()
    miss = lambda c: sum(abs(math.log(r[c] / r.volume)) for r in rows)
    assert len(rows) > 500 and miss("forecast") <= 0.85 * miss("previous")
    assert PipelineModel.load(f"{tmp_path}/model").stages[-1].numFeatures == len(forecast.FEATURES)


def test_features_see_earlier_bars_only(spark):
    bars = [("A", f"2024-01-{d:02}", 10.0 + d % 3, 100 * d) for d in range(1, 12)]
    table = lambda rows: spark.createDataFrame(rows, "symbol string, date string, close double, volume long")
    last = lambda rows: forecast.with_features(table(rows)).where("date = '2024-01-11'").select(*forecast.FEATURES).first()
    assert last(bars) == last([*bars[:-1], ("A", "2024-01-11", 500.0, 7)])
    assert last(bars) != last([*bars[:-2], ("A", "2024-01-10", 500.0, 7), bars[-1]])
    assert forecast.first_test_date(table(bars)) == "2024-01-09"
