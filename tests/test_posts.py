"""Forum ingest rules on hand-built listings (all values are made up for the tests)."""

import datetime as dt

from tickstream.operators import posts as PO
from tickstream.schemas import POST_LISTINGS

T0 = dt.datetime(2024, 1, 5, 12, 0, tzinfo=dt.timezone.utc)


def row(fetch, sub, rank, score=1, url=None, err=None, title=None, post=None):
    if err is not None:
        return (fetch, sub, None, None, None, None, None, None, err, T0)
    return (fetch, sub, rank, post or f"p{fetch}{sub[0]}{rank}", title or f"post {rank}", score,
            url or f"https://example.com/{fetch}/{sub}/{rank}", 1704290400.0 + rank, None, T0)


def listings(spark, rows):
    return spark.createDataFrame(rows, POST_LISTINGS)


def test_first_five_by_rank_not_score(spark):
    rows = [row(1, "stocks", r, score=100 if r == 6 else r) for r in range(1, 9)]
    got = PO.first_posts(listings(spark, rows)).collect()
    assert sorted(r.rank for r in got) == [1, 2, 3, 4, 5]


def test_failed_tracked_community_voids_fetch(spark):
    rows = [row(1, "stocks", r) for r in range(1, 6)] + [row(1, "wallstreetbets", None, err="timeout")]
    rows += [row(2, "stocks", r) for r in range(1, 3)] + [row(2, "other", None, err="boom")]
    lst = listings(spark, rows)
    got = PO.first_posts(lst).collect()
    assert {r.fetch_id for r in got} == {2}
    rej = PO.rejects(lst).collect()
    assert [(r.record_id, r.details) for r in rej] == [(1, "timeout")]


def test_copies_count_once_and_crossposts_twice(spark):
    shared = "https://example.com/same"
    rows = [row(1, "stocks", 1, url=shared), row(1, "stocks", 1, url=shared), row(1, "wallstreetbets", 2, url=shared)]
    lst = listings(spark, rows)
    assert PO.first_posts(lst).count() == 2
    (cp,) = PO.crosspost_urls(lst).collect()
    assert (cp.stocks_rank, cp.wsb_rank) == (1, 2)


def test_cashtags(spark):
    rows = [
        row(1, "stocks", 1, title="$ABC and $ABC and $DEFGH", post="a"),
        row(2, "stocks", 1, title="$ABCDEF no, $ab no, $X1 no, $XY.", post="b"),
        row(3, "stocks", 1, title="$ABC again", post="a"),
    ]
    got = {(r.symbol, r.posts) for r in PO.ticker_mentions(listings(spark, rows)).collect()}
    assert got == {("ABC", 1), ("DEFGH", 1), ("XY", 1)}
