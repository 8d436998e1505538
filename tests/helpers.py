"""Comparison helpers: rows from Spark and DuckDB as sorted, normalised tuples."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["search_log", "search_log2", "corpus_lines", "keyword_feed", "word_scores",
          "ledger_lines", "cell_versions", "cell_updates", "date_inputs"]


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((norm(k), norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(sorted((k, norm(v)) for k, v in value.asDict().items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str) -> list[tuple]:
    rel = con.sql(sql)
    return sorted((tuple(norm(v) for v in r) for r in rel.fetchall()), key=_key)


def duck_columns(con, sql: str) -> list[str]:
    return list(con.sql(sql).columns)


def assert_same_rows(actual: list[tuple], expected: list[tuple], limit: int = 5) -> None:
    if actual == expected:
        return
    from collections import Counter
    a, e = Counter(actual), Counter(expected)
    extra = list((a - e).elements())[:limit]
    missing = list((e - a).elements())[:limit]
    raise AssertionError(f"{len(actual)} rows vs {len(expected)} expected; "
                         f"unexpected {extra}; missing {missing}")
