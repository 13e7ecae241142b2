"""Helpers to compare a Spark result with reference rows, order-insensitively."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import duckdb

TABLES = ["survey_persons", "codebook_entries", "official_grid", "official_unemployment", "minimum_wages",
          "region_shapes", "city_points"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run reference SQL with each table of ``folder`` registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v))) for v in row)


def same_value(a, b, rel: float = 1e-9, abs_tol: float = 1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, list) or isinstance(b, list):
        return list(a) == list(b)
    return a == b


def diff_rows(spark_cols: Sequence[str], spark_rows: Sequence[tuple], ref_cols: Sequence[str],
              ref_rows: Sequence[tuple], limit: int = 5) -> list[str]:
    """Differences between two row sets compared as multisets (empty when they agree)."""
    problems = []
    if list(spark_cols) != list(ref_cols):
        problems.append(f"columns differ: {list(spark_cols)} vs {list(ref_cols)}")
        return problems
    if len(spark_rows) != len(ref_rows):
        problems.append(f"row counts differ: {len(spark_rows)} vs {len(ref_rows)}")
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    for ra, rb in zip(a, b):
        if not all(same_value(x, y) for x, y in zip(ra, rb)):
            problems.append(f"row differs:\n  spark {ra}\n  ref   {rb}")
            if len(problems) >= limit:
                break
    return problems
