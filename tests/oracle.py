"""Compare a Spark result with a DuckDB query over the same landed tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

from tickstream.sources.landed import table_path

PLANS_DIR = Path(__file__).resolve().parent.parent / "tickstream" / "plans"
TABLES = ("quote_responses", "news_responses", "post_listings", "feed_log", "sentiment_lexicon")


def oracle_sql(name: str) -> str:
    return (PLANS_DIR / f"{name}.sql").read_text()


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(tables_dir, t)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 6)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(r) for r in df.select(*columns).collect()]


def diff(spark_df, tables_dir: str, sql: str, limit: int = 5) -> str:
    """Empty string when both sides hold the same bag of rows, else a short report."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got = normalized(spark_rows(spark_df, cols))
    want = normalized(expected)
    if got == want:
        return ""
    from collections import Counter

    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:limit]
    missing = list((w - g).elements())[:limit]
    return f"spark {len(got)} rows, oracle {len(want)} rows\nonly in spark: {extra}\nonly in oracle: {missing}"


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
