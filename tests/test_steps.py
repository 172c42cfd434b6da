"""Jobs whose results are checked against other jobs over the same tables."""

from oracle import data_dir, normalized
from pyspark.sql import functions as F

from tickstream.plans import headlines, steps, topics


def test_flattened_struct_reads_only_the_price_field(spark):
    tables = data_dir("sf0.001")
    flat = steps.flatten_struct(spark, tables)
    assert flat.columns == ["partition", "offset", "symbol", "price"]
    strict = topics.decode_price_strict(spark, tables)
    both = flat.alias("f").join(strict.alias("s"), ["partition", "offset"])
    assert both.count() == flat.count() > 0
    # Where the strict decoder finds a price, the lenient one reads the same.
    priced = both.where("s.price IS NOT NULL")
    assert priced.count() > 0 and priced.where("NOT f.price <=> s.price").isEmpty()


def test_topic_clusters_count_every_message_once(spark):
    tables = data_dir("sf0.001")
    daily = headlines.headline_topic_clusters(spark, tables)
    messages = headlines.headlines(spark, tables).where(F.trim("headline") != "")
    want = messages.groupBy(F.to_date("timestamp").alias("day")).agg(F.count("*"), F.count_distinct("headline"))
    got = daily.groupBy("day").agg(F.sum("messages"), F.sum("headlines"))
    assert normalized(tuple(r) for r in got.collect()) == normalized(tuple(r) for r in want.collect())
