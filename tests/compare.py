"""Helpers comparing a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("bar_downloads", "daily_bars", "watchlists", "analysis_requests")


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets (from ``TEST_DATA_DIR``)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare_rows(
    spark_cols: list[str], spark_rows: list[tuple], ref_cols: list[str], ref_rows: list[tuple],
    rel: float = 1e-6, abs_tol: float = 1e-9, loose: tuple[str, ...] = (),
) -> list[str]:
    """Differences between two results, order-insensitive; empty when they agree.

    ``loose`` names columns whose values are not compared (labels whose last
    digit may legitimately differ on a rounding tie).
    """
    problems = []
    if spark_cols != ref_cols:
        return [f"columns differ: {spark_cols} vs {ref_cols}"]
    if len(spark_rows) != len(ref_rows):
        problems.append(f"row count {len(spark_rows)} vs {len(ref_rows)}")
    skip = {spark_cols.index(c) for c in loose if c in spark_cols}
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_sort_key)
    for ra, rb in zip(a, b):
        for i, (x, y) in enumerate(zip(ra, rb)):
            if i in skip:
                continue
            if not _close(x, y, rel, abs_tol):
                problems.append(f"column {spark_cols[i]}: {ra} vs {rb}")
                break
        if len(problems) > 5:
            break
    return problems
