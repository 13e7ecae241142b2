"""Reports on households, youth, incomes, revisions, codes, precision and periods, on small made-up rows."""

import math

import pytest
from pyspark.sql import functions as F

from laborcube.operators import profile


def rows(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def survey(spark):
    """Five dwellings in three months; one has no design row."""
    people = spark.createDataFrame(
        [(d, 2024, m, 30, 2.0, oci, dsi) for m in (1, 2, 3) for d, oci, dsi in
         [(1, 1, None), (1, None, 1), (2, 1, None), (3, 1, None), (3, None, None), (4, None, 1), (5, 1, None)]],
        "DIRECTORIO long, year int, MES int, P6040 int, FEX_C18 double, OCI int, DSI int")
    return people.withColumn("formal_employment", F.lit(1)).withColumn("P3271_label", F.lit("Mujer")).withColumn("P6500", F.col("MES") * 100.0)


def test_column_profile(spark):
    table = spark.createDataFrame([(1, None), (None, None), (3, "x")], "a int, b string")
    found = [tuple(r) for r in profile.column_profile(table, ["b", "missing", "a"]).collect()]
    assert sorted(found) == [("a", True, "int", 1, 3), ("b", True, "string", 2, 3), ("missing", False, None, None, 3)]
    assert profile.column_profile(table.limit(0), ["a"]).first().n_null == 0
