import numpy as np
import pytest
from pyspark.sql import functions as F

from tickstream.llm import membership


def hashes(df):
    return df.select(F.xxhash64("id").alias("h")).toArrow().column("h").to_numpy()


@pytest.mark.parametrize("members", [0, 1, 500])
def test_every_member_passes_and_most_others_do_not(spark, members):
    held = spark.range(members).selectExpr("id * 7 + 1 AS id", "1 AS other").repartition(3)
    may_belong = membership.member_test(held, "id")
    assert may_belong(hashes(held)).all()
    assert np.sum(may_belong(hashes(spark.range(20_000)))) < members + 600


def test_a_full_filter_lets_all_pass(spark, monkeypatch):
    monkeypatch.setattr(membership, "MAX_BITS", 64)
    assert membership.member_test(spark.range(1000), "id")(hashes(spark.range(2000))).all()
