"""Comparing a job's result with its SQL statement run in DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb


def normalise(value, digits: int = 9):
    """A comparable form of a result value: floats rounded to significant digits."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if hasattr(value, "isoformat"):
        return value.isoformat(sep=" ") if hasattr(value, "hour") else value.isoformat()
    return value


def rows_of(records, digits: int = 9) -> list[tuple]:
    """Sorted tuples of normalised values, for order-insensitive comparison."""
    out = [tuple(normalise(v, digits) for v in r) for r in records]
    return sorted(out, key=lambda t: tuple((v is None, str(type(v)), v if v is not None else 0) for v in t))


TABLES = ["dated_lines", "pageviews", "hour_files", "residents", "training_rows", "matrix_rows", "title_views"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_matches_sql(df, data_dir: str, sql: str, digits: int = 9) -> None:
    cols, expected = duckdb_rows(data_dir, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = rows_of(df.collect(), digits)
    want = rows_of(expected, digits)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
