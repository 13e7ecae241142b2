"""Checks of delivered person records before they enter the estimates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborcube.operators.measures import flag
from laborcube.operators.median import finite
from laborcube.schema import AGE, MONTH, PERSON_KEY, WEIGHT, WORKING_AGE_FROM

RULES = ["no_month", "no_age", "no_weight", "wrong_year", "unknown_place", "two_statuses", "no_status", "repeated"]
ANY = "any"


def rules(people: DataFrame) -> list[Column]:
    """What a faulty record shows, in the order of ``RULES``. ``copy`` numbers a person's rows."""
    statuses = sum((F.when(flag(people, s) == 1, 1).otherwise(0) for s in ("OCI", "DSI", "FFT")), F.lit(0))
    return [
        F.col(MONTH).isNull() | ~F.col(MONTH).between(1, 12),
        F.col(AGE).isNull() | (F.col(AGE) < 0),
        ~finite(F.col(WEIGHT)) | (F.col(WEIGHT) <= 0),
        ~F.col("PER").eqNullSafe(F.col("year")),
        F.col("DPTO_label").isNull(),
        statuses > 1,
        (F.col(AGE) >= WORKING_AGE_FROM) & (statuses == 0),
        F.col("copy") > 1,
    ]


def screened(labelled: DataFrame) -> DataFrame:
    """All records with ``failed``, the names of the rules they fail; of a person's copies all but one are ``repeated``."""
    numbered = labelled.withColumn("copy", F.row_number().over(Window.partitionBy(*PERSON_KEY).orderBy(*PERSON_KEY)))
    failed = F.array_compact(F.array(*[F.when(condition, name) for name, condition in zip(RULES, rules(labelled))]))
    return numbered.withColumn("failed", failed).drop("copy")


def failure_report(records: DataFrame) -> DataFrame:
    """Failing rows of each year by rule, and with any failure, as a number and a share of the year's rows in percent."""
    names = [*RULES, ANY]
    hit = [F.count_if(F.array_contains("failed", n) if n != ANY else F.size("failed") > 0).alias(n) for n in names]
    counts = records.groupBy("year").agg(F.count("*").alias("n"), *hit).unpivot(["year", "n"], names, "rule", "n_rows")
    return counts.select(F.col("year").cast("int"), "rule", "n_rows", (F.col("n_rows") * 100 / F.col("n")).alias("share"))


def screen_records(labelled: DataFrame, root: str) -> DataFrame:
    """Write every record to the new folder ``root``, in one pass, and return the report.

    ``root`` then holds two tables, ``status=accepted`` and ``status=rejected``; the latter's rows name the
    rules they fail.
    """
    status = F.when(F.size("failed") == 0, "accepted").otherwise("rejected")
    screened(labelled).withColumn("status", status).write.partitionBy("status").parquet(root)
    return failure_report(labelled.sparkSession.read.parquet(root))
