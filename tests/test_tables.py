"""Checks on the sf0.01 tables for queries whose result has no single exact SQL form."""

import duckdb

from compare import TABLES
from laborcube.plans import queries


def test_approximate_median_rank_bound(spark, sf001):
    approx = queries.approx_median_income(spark, sf001).toPandas()
    exact = queries.median_income_by_department(spark, sf001).toPandas()
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    con.register("approx", approx)
    # Department labels come from the exact query's groups, which the reference SQL checks.
    pairs = con.execute("""
        WITH labels AS (SELECT DISTINCT DPTO_label FROM approx),
        p AS (SELECT wave_year AS year, MES AS month,
                     CASE WHEN length(DPTO) < 2 THEN lpad(DPTO, 2, '0') ELSE DPTO END AS DPTO, P6500 AS v, FEX_C18 AS w
              FROM survey_persons WHERE OCI = 1 AND isfinite(P6500) AND isfinite(FEX_C18) AND FEX_C18 > 0)
        SELECT a.year, a.month, a.DPTO_label, a.median_income,
               sum(p.w) AS total, sum(CASE WHEN p.v < a.median_income THEN p.w ELSE 0 END) AS below,
               sum(CASE WHEN p.v <= a.median_income THEN p.w ELSE 0 END) AS at_or_below
        FROM approx a JOIN (SELECT DISTINCT DPTO_label, code FROM (
               SELECT categoria AS DPTO_label, trim(codigo_categoria) AS code FROM codebook_entries
               WHERE upper(trim(nombre_variable)) = 'DPTO')) l ON l.DPTO_label = a.DPTO_label
        JOIN p ON p.year = a.year AND p.month IS NOT DISTINCT FROM a.month AND p.DPTO = l.code
        WHERE a.median_income IS NOT NULL
        GROUP BY ALL""").fetchall()
    assert pairs
    for year, month, label, m, total, below, at_or_below in pairs:
        assert below <= 0.51 * total + 1e-6, (year, month, label)
        assert at_or_below >= 0.49 * total - 1e-6, (year, month, label)
    assert len(approx) == len(exact)
    assert (approx["n_valid"].sum() == exact["n_valid"].sum())


def py_count(v):
    if abs(v) >= 1_000_000:
        return f"{v / 1_000_000:.2f} M"
    if abs(v) >= 1_000:
        return f"{v / 1_000:.1f} K"
    return f"{v:,.0f}"


def py_text(measure, v):
    if v is None or v != v:
        return "s/d"
    if measure.endswith("_rate"):
        return f"{v:.1f}%"
    if measure == "median_income":
        return "$" + py_count(v)
    return py_count(v)
