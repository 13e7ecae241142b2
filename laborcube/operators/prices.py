"""Incomes in constant prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborcube.schema import CUBE_KEY, LABEL_COLUMNS


def real_income_series(cube: DataFrame, prices: DataFrame) -> DataFrame:
    """Median incomes of the cube's dated rows in prices of the last month of ``prices`` (year, month, price).

    ``real_change`` is the change in percent from twelve months before. Both are null where an income or a
    price is missing; no price stands in for another month's.
    """
    index = prices.select("year", "month", "price")
    base = index.agg(F.max_by("price", F.struct("year", "month"))).scalar()
    dated = cube.where(F.col("year").isNotNull() & F.col("month").isNotNull()).select(*CUBE_KEY, "median_income")
    real = dated.join(index, ["year", "month"], "left").withColumn("real_income", F.try_divide(F.col("median_income") * base, F.col("price")))
    year_before = Window.partitionBy("dimension", *LABEL_COLUMNS).orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(-12, -12)
    change = (F.try_divide(F.col("real_income"), F.max("real_income").over(year_before)) - 1) * 100
    return real.withColumn("real_change", change).select(*CUBE_KEY, "median_income", "real_income", "real_change")
