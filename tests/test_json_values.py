"""Message text counts as JSON only when it is one whole value."""

import pytest
from pyspark.sql import functions as F

from tickstream.functions import json as J

# Made-up message texts.
SINGLE = ['{"a": 1}', "[1, 2]", '"x"', "7", " null ", "[]", '{"a": "]"}', "true"]
OTHER = ['{"a": 1} junk', '{"a": 1}{"b": 2}', "1, 2", "[1]]", "", "  ", "{bad", "1] x", ",", '"a", "b"', None]


@pytest.mark.parametrize("as_bytes", [False, True])
def test_only_a_single_value_is_json(spark, as_bytes):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*SINGLE, *OTHER])], "i int, t string")
    parsed = J.parse_bytes(F.col("t").cast("binary")) if as_bytes else J.parse("t")
    got = [r.ok for r in rows.select("i", parsed.isNotNull().alias("ok")).sort("i").collect()]
    assert got == [True] * len(SINGLE) + [False] * len(OTHER)
