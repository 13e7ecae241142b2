"""Profiles of the person table: column presence and nulls, value frequencies, numeric summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborcube.operators.joins import null_safe_join
from laborcube.operators.median import exact_quantiles, finite

PROFILE_VARIABLES = ["DIRECTORIO", "MES", "DPTO", "AREA", "P3271", "P6040", "OCI", "DSI", "FT", "FFT",
                     "P6430", "OFICIO_C8", "P6500", "FEX_C18", "EI"]
FREQUENCY_VARIABLES = ["MES", "OCI", "DSI", "FT", "FFT", "AREA"]
SUMMARY_VARIABLES = ["FEX_C18", "P6500"]


def column_profile(df: DataFrame, variables: Sequence[str] = PROFILE_VARIABLES) -> DataFrame:
    """Per listed variable: present or not, Spark SQL type, null count and row count.

    One aggregate pass counts the nulls of every present column together.
    """
    present = [v for v in variables if v in df.columns]
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(F.col(v).isNull()).alias(f"__n_{i}") for i, v in enumerate(present)])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    entries = []
    for v in variables:
        if v in present:
            i = present.index(v)
            entries.append(F.struct(F.lit(v).alias("variable"), F.lit(True).alias("present"),
                                    F.lit(types[v]).alias("type"), F.col(f"__n_{i}").cast("bigint").alias("n_null")))
        else:
            entries.append(F.struct(F.lit(v).alias("variable"), F.lit(False).alias("present"),
                                    F.lit(None).cast("string").alias("type"), F.lit(None).cast("bigint").alias("n_null")))
    return (counts.select(F.col("__rows").cast("bigint").alias("n_rows"), F.explode(F.array(*entries)).alias("x"))
            .select("x.variable", "x.present", "x.type", "x.n_null", "n_rows"))


def value_frequencies(df: DataFrame, variables: Sequence[str] = FREQUENCY_VARIABLES) -> DataFrame:
    """Unweighted row count per (variable, value as text); null is a value of its own."""
    long = df.select(*[F.col(v).cast("string").alias(v) for v in variables]).unpivot(
        [], list(variables), "variable", "value")
    return long.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def numeric_summary(df: DataFrame, variables: Sequence[str] = SUMMARY_VARIABLES) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per variable, nulls ignored.

    Quartiles use the exact bucketed order statistics, so no single task ever holds all
    values of a variable.
    """
    long = (df.select(*[F.col(v).cast("double").alias(v) for v in variables])
            .unpivot([], list(variables), "variable", "value")
            .where(finite(F.col("value"))))
    moments = long.groupBy("variable").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quartiles = exact_quantiles(long, ["variable"], "value", (0.25, 0.5, 0.75))
    out = null_safe_join(moments, quartiles, ["variable"], "left")
    return out.select("variable", F.col("count").cast("bigint"), "mean",
                      F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                      "min", "p25", "p50", "p75", "max")
