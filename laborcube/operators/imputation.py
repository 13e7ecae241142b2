"""Missing incomes filled from the most similar respondent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborcube.operators.joins import null_safe_join
from laborcube.operators.median import finite
from laborcube.schema import INCOME, PERSON_KEY

ALIKE = ["year", "P3271", "P6430"]
BLOCK = ["P3042", "P6040", "DPTO"]
UNPAID = [6, 8]


BEFORE = (Window.unboundedPreceding, -1)


def impute_income(people: DataFrame) -> DataFrame:
    """One row per employed person with their ``income``, or that of the nearest respondent like them.

    People of one year, sex and position at work are put in order by education, age and department. The donor is
    the nearest person before them with a valid income, or else the nearest after. Unpaid work gets no donor.

    A group can hold a third of the survey, so no task puts a whole group in order: people are ordered within
    one education, age and department, and only the first and last donors of these blocks within the group. Who comes
    next is looked up in reverse order: Spark extends a frame row by row from its start, but scans one of all following
    rows anew for each row.
    """
    employed = people.where(F.col("OCI") == 1).dropDuplicates(PERSON_KEY)
    donor = F.when(finite(F.col(INCOME)), F.struct(F.col(INCOME).cast("double").alias("income"), *PERSON_KEY))
    rows = employed.select(*PERSON_KEY, *ALIKE, *BLOCK, donor.alias("own"))

    place = F.struct(*PERSON_KEY)
    blocks = rows.groupBy(*ALIKE, *BLOCK).agg(F.min_by("own", F.when(F.col("own").isNotNull(), place)).alias("first"),
                                              F.max_by("own", F.when(F.col("own").isNotNull(), place)).alias("last"))
    group, block = Window.partitionBy(*ALIKE), Window.partitionBy(*ALIKE, *BLOCK)
    onward = group.orderBy(*[F.col(c).asc_nulls_last() for c in BLOCK]).rowsBetween(*BEFORE)
    backward = group.orderBy(*[F.col(c).desc_nulls_first() for c in BLOCK]).rowsBetween(*BEFORE)
    blocks = blocks.select(*ALIKE, *BLOCK, F.last("last", True).over(onward).alias("earlier"), F.last("first", True).over(backward).alias("later"))

    onward = block.orderBy(*[F.col(c).asc() for c in PERSON_KEY]).rowsBetween(*BEFORE)
    backward = block.orderBy(*[F.col(c).desc() for c in PERSON_KEY]).rowsBetween(*BEFORE)
    near = rows.select("*", F.last("own", True).over(onward).alias("before"), F.last("own", True).over(backward).alias("after"))
    paid = ~F.coalesce(F.col("P6430").isin(UNPAID), F.lit(False))
    found = null_safe_join(near, blocks, [*ALIKE, *BLOCK]).withColumn(
        "from", F.when(F.col("own").isNull() & paid, F.coalesce("before", "earlier", "after", "later")))
    return found.select(*PERSON_KEY, "year", F.coalesce("own.income", "from.income").alias("income"), F.col("from").isNotNull().alias("imputed"),
                        *[F.col(f"from.{c}").alias(f"donor_{c}") for c in PERSON_KEY])
