"""Jobs without a plain SQL statement of their result, checked by brute force or tolerance."""

import math
import random

import pytest
from pyspark.sql import functions as F

from oracle import data_dir, oracle_sql
from tickstream.operators import graph as G
from tickstream.operators import headlines as H
from tickstream.plans import posts as PP
from tickstream.plans import prices as PR
from tickstream.plans import topics as TP


def union_find(sets):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s in sets:
        for x in s:
            parent.setdefault(x, x)
        for x in s[1:]:
            a, b = find(s[0]), find(x)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for x in parent:
        comps.setdefault(find(x), []).append(x)
    return {x: (min(c), len(c)) for c in comps.values() for x in c}


def test_components_on_built_sets(spark, tmp_path):
    sets = [["B", "A"], ["C"], ["D", "E"], ["E", "F", "G"], ["A", "H"], [], ["Z"], ["Y", "Z"]]
    df = spark.createDataFrame([(s,) for s in sets], "symbols array<string>")
    got = {r.symbol: (r.component, r.size) for r in G.co_mention_components(df, str(tmp_path)).collect()}
    assert got == union_find([s for s in sets if s])


def test_components_on_forum_titles(spark):
    tables = data_dir("sf0.01")
    got = {r.symbol: (r.component, r.size) for r in PP.co_mention_components(spark, tables).collect()}
    titles = PP.listings(spark, tables).where(F.col("title").isNotNull()).select("title").collect()
    import re

    pattern = re.compile(r"\$([A-Z]{1,5})(?![A-Za-z0-9])")
    sets = [sorted(set(pattern.findall(t.title))) for t in titles]
    assert got == union_find([s for s in sets if s])


def test_quantiles_within_one_percent_of_rank(spark):
    tables = data_dir("sf0.01")
    prices = TP.decoded_prices(spark, tables).where(F.col("symbol").isNotNull() & F.col("price").isNotNull())
    exact = {}
    for r in prices.select("symbol", "price").collect():
        exact.setdefault(r.symbol, []).append(r.price)
    for r in PR.approx_price_quantiles(spark, tables).collect():
        values = sorted(exact[r.symbol])
        n = len(values)
        assert r.messages == n
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = min(max(math.floor((p - 0.01) * n), 1), n)
            hi = min(max(math.ceil((p + 0.01) * n), 1), n)
            assert values[lo - 1] <= got <= values[hi - 1], (r.symbol, p)


def test_heavy_hitters_bounds(spark):
    tables = data_dir("sf0.01")
    prices = TP.decoded_prices(spark, tables).where(F.col("symbol").isNotNull())
    from tickstream.functions.time import utc_month

    counts = prices.groupBy(utc_month("timestamp").alias("month"), "symbol").count().collect()
    totals = {}
    for r in counts:
        totals[r.month] = totals.get(r.month, 0) + r["count"]
    got = {(r.month, r.symbol): r for r in PR.heavy_hitter_symbols(spark, tables).collect()}
    for r in counts:
        n = totals[r.month]
        if r["count"] >= 0.01 * n:
            assert (r.month, r.symbol) in got
        if r["count"] < 0.005 * n:
            assert (r.month, r.symbol) not in got
    for (month, _), r in got.items():
        assert abs(r.share - r.messages / totals[month]) < 1e-12


def test_near_duplicates_match_all_pairs(spark):
    # Made-up headlines: reworded copies, a case variant, and short ones that never count.
    heads = [
        "Acme Corp beats estimates as profit climbs in third quarter",
        "acme corp beats estimates as profit climbs in third quarter!",
        "Acme Corp beats estimates as profit climbs in the third quarter",
        "Acme Corp beats estimates as profit climbs",
        "Zeta Labs falls after weak guidance on margins and sales",
        "Zeta Labs falls after weak guidance on margins and sales today",
        "short one",
        "short one two three four five",
        None,
    ]
    df = spark.createDataFrame([(h,) for h in heads], "headline string")
    got = {(r.headline_a, r.headline_b): round(r.jaccard, 9) for r in H.near_duplicates(df).collect()}
    import re

    sets = {h: set(re.findall(r"[a-z0-9]+", h.lower())) for h in heads if h}
    want = {}
    for a in sets:
        for b in sets:
            if a < b and len(sets[a]) >= 6 and len(sets[b]) >= 6:
                j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
                if j >= 0.8:
                    want[(a, b)] = round(j, 9)
    assert got == want and want


def test_components_of_a_long_chain(spark, tmp_path):
    """Rounds grow with the logarithm of the path, and no length stops the job."""
    links = [([f"N{i:03d}", f"N{i + 1:03d}"],) for i in range(300)]
    got = G.co_mention_components(spark.createDataFrame(links, "symbols array<string>"), str(tmp_path)).collect()
    assert {(r.component, r.size) for r in got} == {("N000", 301)}
    assert len(got) == 301
    assert len(list(tmp_path.iterdir())) < 20
