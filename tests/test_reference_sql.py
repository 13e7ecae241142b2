"""Each query with reference SQL matches DuckDB over the same tables (sf0.01)."""

import pytest

from compare import diff_rows, duckdb_rows
from laborcube.plans import queries
from laborcube.plans.oracles import oracle_queries

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(queries, name)(spark, sf001)
    rows = [tuple(r) for r in df.collect()]
    ref_cols, ref_rows = duckdb_rows(sf001, ORACLES[name])
    assert diff_rows(df.columns, rows, ref_cols, ref_rows) == []
