"""The audit of sources against SQL and against a plain count over small rows."""

import re
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import pytest

from oracle import data_dir
from tickstream.llm import divergence, queries

SQL = Path(queries.__file__).with_name("source_divergence.sql")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_equals_sql(spark, scale):
    tables = data_dir(scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tables}/documents.parquet')")
    assert sorted(map(tuple, queries.source_divergence(spark, tables).collect())) == sorted(con.execute(SQL.read_text()).fetchall())


def plain(rows, min_docs, top):
    """All comparisons by definition, over every kept word."""
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ([v or "" for v in row] for row in rows):
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(LOWER))
        docs[lang].update(set(words))
        counts[lang, source].update(words)
        counts[lang,].update(words)
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        kept = [w for w, n in docs[lang].items() if n >= min_docs]

        def share(*group):
            total = sum(counts[group][w] for w in kept)
            return {w: 1 + 10**9 * (counts[group][w] + 2) // (total + 2 * len(kept)) for w in kept}

        apart = lambda p, q: (p - q) ** 2 // (p + q)
        whole = share(lang)
        for source in sources:
            p = share(lang, source)
            pairs = [(-sum(apart(p[w], q[w]) for w in kept), other) for other in sources - {source} for q in [share(lang, other)]]
            terms = [(-apart(p[w], whole[w]), w) for w in kept if counts[lang, source][w] and p[w] > whole[w]]
            for part, found in (("pair", pairs), ("term", sorted(terms, key=lambda t: (t[0], t[1].encode()))[:top])):
                found = sorted(found, key=lambda t: (t[0], t[1].encode()))
                out += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("held", [divergence.HELD_SUMS, 3])
def test_odd_rows_equal_a_plain_count(spark, monkeypatch, held):
    """Made-up rows: copies within and across sources, nulls, a source without words and clashing column names."""
    monkeypatch.setattr(divergence, "HELD_SUMS", held)
    rows = [
        ("en", "a", "the cat, The CAT 42"), ("en", "b", "the cat, The CAT 42"), ("en", "b", "the cat, The CAT 42"), ("en", "b", "a dog"), ("en", "a", "the dog é"),
        ("en", None, "dog É é"), ("en", "", "the"), ("en", "z", "123 !"), (None, "a", None), ("de", "a", "der Hund"), ("de", "a", "der Hund " * 5000), ("de", "c", ""),
    ]
    table = spark.createDataFrame([(*row, 1, 2) for row in rows], "lang string, source string, text string, n int, `a.b` int").repartition(3)
    got = divergence.compare_sources(table, min_docs=2, top_terms=2)
    assert sorted(map(tuple, got.collect())) == plain(rows, 2, 2)
    assert divergence.compare_sources(table.limit(0)).count() == 0
