"""Weighted labour measures as aggregate expressions.

All twelve measures of a group come from one conditional aggregate over the person rows:
the age restriction is a ``CASE`` inside each sum, not a filter, so the all-ages totals
and the working-age totals share one scan and one shuffle, and each aggregate is split
into a map-side partial and a final merge by Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborcube.functions.formality import formality_rule
from laborcube.operators.joins import null_safe_join
from laborcube.operators.median import weighted_median
from laborcube.schema import AGE, INCOME, MONTH, WEIGHT, WORKING_AGE_FROM, YEAR
from laborcube.sources.waves import require_columns

FE = "formal_employment"


def flag(df: DataFrame, name: str) -> Column:
    """A status flag's value with null as 0; a missing flag column counts 0 for every row."""
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0)) if name in df.columns else F.lit(0.0)


def adult(age: str = AGE) -> Column:
    """Working age (15 and over); a null age is not working age."""
    return F.col(age) >= WORKING_AGE_FROM


def with_formality(df: DataFrame, year: str = YEAR) -> DataFrame:
    """Add ``formal_employment`` by the rule the columns allow (kept if already there)."""
    if FE in df.columns:
        return df
    rule, _ = formality_rule(df, year)
    return df.withColumn(FE, rule)


def population_sums(df: DataFrame, weight: str = WEIGHT) -> list[Column]:
    """All-ages totals: population, labour force and people outside it."""
    w = F.col(weight)
    return [
        F.sum(w).alias("population"),
        F.sum(flag(df, "FT") * w).alias("labour_force"),
        F.sum(flag(df, "FFT") * w).alias("inactive"),
    ]


def labour_sums(df: DataFrame, weight: str = WEIGHT, age: str = AGE) -> list[Column]:
    """Working-age totals; null for a group with nobody aged 15 or over."""
    w = F.col(weight)
    a = adult(age)
    informal = (F.col("OCI") == 1) & (F.col(FE) == 0) if ("OCI" in df.columns and FE in df.columns) else F.lit(False)
    return [
        F.sum(F.when(a, w)).alias("working_age"),
        F.sum(F.when(a, flag(df, "OCI") * w)).alias("employed"),
        F.sum(F.when(a, flag(df, "DSI") * w)).alias("unemployed"),
        F.sum(F.when(a, F.when(informal, w).otherwise(F.lit(0.0)))).alias("informal"),
    ]


def ratio(num: Column, den: Column) -> Column:
    """100 x num / den, null on a zero or null divisor."""
    return F.try_divide(num, den) * 100.0


def rate_columns() -> list[Column]:
    """The four rates from the weighted totals."""
    e, u, wa, inf = F.col("employed"), F.col("unemployed"), F.col("working_age"), F.col("informal")
    return [
        ratio(u, e + u).alias("unemployment_rate"),
        ratio(e, wa).alias("employment_rate"),
        ratio(e + u, wa).alias("participation_rate"),
        ratio(inf, e).alias("informality_rate"),
    ]


def time_keys(df: DataFrame) -> DataFrame:
    """``month`` from the survey month column (``year`` is already the wave tag)."""
    return df if "month" in df.columns else df.withColumn("month", F.col(MONTH).cast("int"))


def population_totals(persons: DataFrame, group: Sequence[str]) -> DataFrame:
    """Weighted population, labour force and inactive per (year, month, group), all ages."""
    df = time_keys(persons).dropna(subset=list(group)) if group else time_keys(persons)
    return df.groupBy(YEAR, "month", *group).agg(*population_sums(df))


def labour_totals(persons: DataFrame, group: Sequence[str]) -> DataFrame:
    """Weighted working-age, employed, unemployed and informal totals per (year, month, group).

    Only people aged 15 and over count, so groups without any do not appear.
    """
    df = with_formality(time_keys(persons))
    df = df.where(adult())
    if group:
        df = df.dropna(subset=list(group))
    return df.groupBy(YEAR, "month", *group).agg(*labour_sums(df))


def median_income(persons: DataFrame, group: Sequence[str], out: str = "median_income") -> DataFrame:
    """Exact weighted median income of the employed (any age) per (year, month, group)."""
    df = time_keys(persons).where(F.col("OCI") == 1)
    if group:
        df = df.dropna(subset=list(group))
    return weighted_median(df, [YEAR, "month", *group], INCOME, WEIGHT, out)


def dimension_indicators(persons: DataFrame, group: Sequence[str] = ("P3271_label",),
                         name: str = "sexo") -> DataFrame:
    """All twelve measures of one breakdown by year and month, tagged with its name.

    Persons with a null in a grouping column are left out; null year or month form groups.
    """
    group = list(group)
    require_columns(persons, [*group, WEIGHT, AGE, MONTH, YEAR], "person table")
    df = with_formality(time_keys(persons))
    if group:
        df = df.dropna(subset=group)
    keys = [YEAR, "month", *group]
    totals = df.groupBy(*keys).agg(*population_sums(df), *labour_sums(df)).select("*", *rate_columns())
    if "OCI" in df.columns and INCOME in df.columns:
        med = weighted_median(df.where(F.col("OCI") == 1), keys, INCOME, WEIGHT, "median_income")
        out = null_safe_join(totals, med, keys, "left")
    else:
        out = totals.withColumn("median_income", F.lit(None).cast("double"))
    return out.select(
        F.col(YEAR).cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        F.lit(name).alias("dimension"), *[F.col(g) for g in group],
        *[F.col(m).cast("double").alias(m) for m in (
            "population", "labour_force", "inactive", "working_age", "employed", "unemployed", "informal",
            "unemployment_rate", "employment_rate", "participation_rate", "informality_rate", "median_income")])


def informality_by_rule(persons: DataFrame) -> DataFrame:
    """Monthly informality of the employed aged 15+, by whichever formality rule the columns allow.

    ``informal`` counts the employed the rule calls informal (0); with no rule at all it is
    0, not unknown, so the rate is 0 too.
    """
    rule, _ = formality_rule(persons, YEAR)
    df = time_keys(persons).withColumn("__fe", rule).where(adult())
    employed = F.col("OCI") == 1
    w = F.col(WEIGHT)
    out = df.groupBy(YEAR, "month").agg(
        F.sum(flag(df, "OCI") * w).alias("employed"),
        F.sum(F.when(employed & (F.col("__fe") == 0), w).otherwise(F.lit(0.0))).alias("informal"))
    return out.select(F.col(YEAR).cast("int").alias("year"), F.col("month").cast("int").alias("month"),
                      "employed", "informal", ratio(F.col("informal"), F.col("employed")).alias("informality_rate"))
