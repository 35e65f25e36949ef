"""Run expected-result SQL with DuckDB over a data directory and compare results."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("play_lines", "artist_lines", "alias_lines")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same(spark_df, data_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(data_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    e, g = as_multiset(expected), as_multiset(got)
    missing, extra = e - g, g - e
    assert not missing and not extra, (
        f"{len(expected)} expected vs {len(got)} got; missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
    )
