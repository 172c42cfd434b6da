"""Forum listings: tracked communities, whole-fetch rejection, first-N posts, mentions.

Every rule that spans rows of one fetch (a failed community voids the whole
fetch, landed copies count once) is evaluated after one hash shuffle on
``fetch_id``. A fetch holds a few dozen rows, so that key cannot be hot, and
both the window and the de-duplication reuse the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.text import cashtags
from tickstream.functions.time import epoch_seconds_date, utc_date
from tickstream.schemas import TRACKED_COMMUNITIES

FIRST_N = 5
POST_COLUMNS = ("fetch_id", "subreddit", "rank", "title", "score", "url", "created_utc")


def tracked(listings: DataFrame, communities=TRACKED_COMMUNITIES) -> DataFrame:
    return listings.where(F.col("subreddit").isin(*communities))


def _with_fetch_failed(rows: DataFrame) -> DataFrame:
    failed = F.max(F.col("fetch_error").isNotNull()).over(Window.partitionBy("fetch_id"))
    return rows.repartition("fetch_id").withColumn("_fetch_failed", failed)


def first_posts(listings: DataFrame, n: int = FIRST_N, communities=TRACKED_COMMUNITIES) -> DataFrame:
    """First ``n`` posts of each tracked community of each fetch none of whose tracked communities failed."""
    rows = tracked(listings, communities).where(
        (F.col("rank").between(1, n)) | F.col("fetch_error").isNotNull()
    )
    rows = _with_fetch_failed(rows)
    return (
        rows.where(~F.col("_fetch_failed") & F.col("fetch_error").isNull())
        .dropDuplicates(["fetch_id", "subreddit", "rank"])
        .select(*POST_COLUMNS)
    )


def rejects(listings: DataFrame, communities=TRACKED_COMMUNITIES) -> DataFrame:
    """One reject per fetch in which a tracked community could not be fetched."""
    errs = tracked(listings, communities).where(F.col("fetch_error").isNotNull())
    first, second = communities
    details = F.coalesce(
        F.max(F.when(F.col("subreddit") == first, F.col("fetch_error"))),
        F.max(F.when(F.col("subreddit") == second, F.col("fetch_error"))),
    )
    return errs.groupBy("fetch_id").agg(details.alias("details")).select(
        F.lit("posts").alias("feed"),
        F.col("fetch_id").alias("record_id"),
        F.lit("a tracked community could not be fetched").alias("reason"),
        "details",
    )


def union_listings(listings: DataFrame, communities=TRACKED_COMMUNITIES) -> DataFrame:
    """All ranks of the tracked communities' successful listings as one bag; copies once."""
    per_community = [
        listings.where((F.col("subreddit") == c) & F.col("fetch_error").isNull()) for c in communities
    ]
    bag = per_community[0]
    for more in per_community[1:]:
        bag = bag.unionByName(more)
    return bag.dropDuplicates(["fetch_id", "subreddit", "rank"]).select(
        "fetch_id", "subreddit", "rank", "post_id", "title", "score", "url", "created_utc"
    )


def score_leaders(listings: DataFrame, n: int = 5) -> DataFrame:
    """Each day's ``n`` highest-scoring posts per community, ties by post id."""
    best = (
        listings.where(F.col("post_id").isNotNull() & F.col("score").isNotNull())
        .withColumn("day", utc_date("fetched_at"))
        .groupBy("day", "subreddit", "post_id")
        .agg(F.max("score").alias("score"))
    )
    order = Window.partitionBy("day", "subreddit").orderBy(F.col("score").desc(), F.col("post_id"))
    return (
        best.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("day", "subreddit", F.col("rank").cast("int"), "post_id", "score")
    )


def crosspost_urls(listings: DataFrame, communities=TRACKED_COMMUNITIES) -> DataFrame:
    """URLs one fetch lists under both tracked communities, with the least rank in each."""
    first, second = communities
    return (
        listings.where(F.col("fetch_error").isNull() & F.col("url").isNotNull())
        .where(F.col("subreddit").isin(*communities))
        .groupBy("fetch_id", "url")
        .agg(
            F.min(F.when(F.col("subreddit") == first, F.col("rank"))).alias("stocks_rank"),
            F.min(F.when(F.col("subreddit") == second, F.col("rank"))).alias("wsb_rank"),
            F.max(F.when(F.col("subreddit") == first, F.lit(True))).alias("_in_first"),
            F.max(F.when(F.col("subreddit") == second, F.lit(True))).alias("_in_second"),
        )
        .where(F.col("_in_first") & F.col("_in_second"))
        .select("fetch_id", "url", "stocks_rank", "wsb_rank")
    )


def ticker_mentions(listings: DataFrame) -> DataFrame:
    """Daily count of distinct posts that mention each cashtag symbol.

    Rows are reduced per post first (least creation time and the set of its
    symbols, both partial aggregates), so a pinned post listed in thousands of
    fetches sends one small row per map task, and the count per (symbol, day)
    is then a plain count over distinct posts.
    """
    rows = listings.where(F.col("post_id").isNotNull() & F.col("title").isNotNull())
    per_post = rows.select("post_id", "created_utc", F.explode_outer(cashtags("title")).alias("symbol"))
    posts = per_post.groupBy("post_id").agg(
        F.min("created_utc").alias("created_utc"), F.collect_set("symbol").alias("symbols")
    )
    return (
        posts.select(epoch_seconds_date("created_utc").alias("day"), F.explode("symbols").alias("symbol"))
        .groupBy("symbol", "day")
        .agg(F.count("*").alias("posts"))
    )


def community_activity_daily(listings: DataFrame) -> DataFrame:
    """Per community and UTC fetch day: fetches, failed fetches, distinct posts, mean score.

    Three distinct counts in one aggregate would make Spark expand every row
    three times. Instead each count is reduced on its own key (fetch, post),
    and the partial results are stacked and summed per (community, day).
    """
    rows = listings.dropDuplicates(["fetch_id", "subreddit", "rank"]).withColumn("day", utc_date("fetched_at"))
    keys = ["subreddit", "day"]
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    nothing = F.lit(None).cast("double")

    def stack(df: DataFrame, fetches, failed, posts, score_sum, scored) -> DataFrame:
        return df.select(
            *keys,
            fetches.alias("fetches"),
            failed.alias("failed"),
            posts.alias("posts"),
            score_sum.alias("score_sum"),
            scored.alias("scored"),
        )

    per_fetch = rows.groupBy(*keys, "fetch_id").agg(F.max(F.col("fetch_error").isNotNull()).alias("_failed"))
    per_post = rows.where(F.col("post_id").isNotNull()).select(*keys, "post_id").distinct()
    scores = rows.groupBy(*keys).agg(F.sum("score").alias("_sum"), F.count("score").alias("_n"))
    stacked = (
        stack(per_fetch, one, F.col("_failed").cast("bigint"), zero, nothing, zero)
        .unionByName(stack(per_post, zero, zero, one, nothing, zero))
        .unionByName(stack(scores, zero, zero, zero, F.col("_sum").cast("double"), F.col("_n")))
    )
    totals = stacked.groupBy(*keys).agg(
        F.sum("fetches").alias("fetches"),
        F.sum("failed").alias("failed"),
        F.sum("posts").alias("posts"),
        F.sum("score_sum").alias("_sum"),
        F.sum("scored").alias("_n"),
    )
    avg = F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n"))
    return totals.select(*keys, "fetches", "failed", "posts", avg.alias("avg_score"))
