"""Analytics over the indicator cube: slices, context series, trends, rankings, shares, gaps.

The cube is bounded by breakdowns x groups x months, not by the number of persons, so
these operators work on small inputs; they still stay relational. "Whichever exists"
choices are ``EXISTS`` subqueries and "the latest period" is a scalar subquery, so
nothing is decided by collecting rows to the driver. Windows without a partition key
only ever run over one series of the cube (one row per month or per label).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborcube.functions.periods import period
from laborcube.functions.recodes import AGE_BAND_NAMES
from laborcube.schema import BREAKDOWNS, CROSSABLE_BREAKDOWNS, MEASURES, PLACE_COLUMN

HEADLINE_MEASURES = ["unemployment_rate", "employment_rate", "participation_rate", "informality_rate",
                     "population", "employed", "unemployed", "median_income"]


def dated(cube: DataFrame) -> DataFrame:
    """Cube rows with a known year and month, with their first-day ``period``."""
    df = cube.where(F.col("year").isNotNull() & F.col("month").isNotNull())
    return df if "period" in df.columns else df.withColumn("period", period("year", "month"))


def _in(df: DataFrame, column: str, values: Iterable | None) -> DataFrame:
    return df if values is None else df.where(F.col(column).isin(list(values)))


def in_periods(df: DataFrame, years: Iterable[int] | None = None, months: Iterable[int] | None = None) -> DataFrame:
    """Rows in the listed years and months (all when a list is None)."""
    return _in(_in(df, "year", years), "month", months)


def _cube_columns(cube: DataFrame) -> list[str]:
    """Cube columns plus the ``period`` that ``dated`` adds."""
    return [*[c for c in cube.columns if c != "period"], "period"]


# ---------------------------------------------------------------------------- slices

def slice_cube(cube: DataFrame, dimension: str = "dpto_sexo", years: Iterable[int] | None = (2024, 2025),
               months: Iterable[int] | None = None, place_column: str | None = "DPTO_label",
               place: str | None = "Bogotá, D.C.") -> DataFrame:
    """One breakdown in the chosen years and months, filtered by place only where it has one.

    ``scope`` is 'place' when the place filter applied and 'all' when the breakdown has no
    such column or no place was given.
    """
    rows = in_periods(dated(cube).where(F.col("dimension") == dimension), years, months)
    applies = place is not None and place_column is not None and place_column in BREAKDOWNS.get(dimension, ())
    if applies:
        rows = rows.where(F.col(place_column) == place)
    return rows.select(*_cube_columns(cube), F.lit("place" if applies else "all").alias("scope"))


def _fallback(local: DataFrame, other: DataFrame, local_scope: str, other_scope: str) -> DataFrame:
    """``local`` rows if there are any, else ``other`` rows, tagged with their scope."""
    return (local.withColumn("scope", F.lit(local_scope))
            .unionByName(other.where(~local.exists()).withColumn("scope", F.lit(other_scope))))


def territory_context(cube: DataFrame, level: str = "departamento", place: str | None = "Bogotá, D.C.",
                      years: Iterable[int] | None = None) -> DataFrame:
    """Monthly series of the chosen department or city, else the national series."""
    base = dated(cube)
    national = _in(base.where(F.col("dimension") == "nacional"), "year", years).select(*_cube_columns(cube))
    if place is None:
        return national.withColumn("scope", F.lit("national"))
    label = PLACE_COLUMN[level]
    local = (_in(base.where((F.col("dimension") == level) & (F.col(label) == place)), "year", years)
             .select(*_cube_columns(cube)))
    return _fallback(local, national, "local", "national")


def demographic_drilldown(cube: DataFrame, base: str = "sexo_edad", level: str = "ciudad",
                          place: str | None = "Bogotá D.C.", years: Iterable[int] | None = None,
                          months: Iterable[int] | None = None) -> DataFrame:
    """A demographic breakdown for the chosen place, else its national version."""
    rows = in_periods(dated(cube), years, months)
    national = rows.where(F.col("dimension") == base).select(*_cube_columns(cube))
    if place is None:
        return national.withColumn("scope", F.lit("national"))
    prefix = "dpto" if level in ("dpto", "departamento") else "ciudad"
    label = PLACE_COLUMN[prefix]
    local = (rows.where((F.col("dimension") == f"{prefix}_{base}") & (F.col(label) == place))
             .select(*_cube_columns(cube)))
    return _fallback(local, national, "place", "national")


def for_place(cube: DataFrame, level: str, place: str | None) -> DataFrame:
    """The cube with the place's own demographic breakdowns in place of the national ones, where it has them."""
    if place is None:
        return cube
    prefix = "dpto" if level in ("dpto", "departamento") else "ciudad"
    names = [f"{prefix}_{base}" for base in CROSSABLE_BREAKDOWNS]
    local = (cube.where(F.col("dimension").isin(names) & (F.col(PLACE_COLUMN[prefix]) == place))
             .withColumn("dimension", F.substring("dimension", len(prefix) + 2, 100)))
    return cube.join(local.select("dimension").distinct(), "dimension", "left_anti").unionByName(local)


def trend_series(cube: DataFrame, level: str = "departamento", place: str | None = None,
                 years: Iterable[int] | None = None, selected_month: int = 6) -> DataFrame:
    """Monthly rates of the active place over every month of the chosen years."""
    ctx = dated(territory_context(cube, level, place, years))
    return (ctx.select("period", "year", "month", "unemployment_rate", "employment_rate",
                       "participation_rate", "informality_rate",
                       (F.col("inactive") / 1_000_000).alias("inactive_millions"),
                       (F.col("month") == selected_month).alias("selected"))
            .orderBy("period"))


def kpi_deltas(cube: DataFrame, level: str = "departamento", place: str | None = None,
               years: Iterable[int] | None = None, months: Iterable[int] | None = (6,),
               measures: Sequence[str] = HEADLINE_MEASURES) -> DataFrame:
    """Latest and previous value of each headline measure in the slice, their change and its sign.

    "Previous" is the slice's row before the last, so with one month chosen it is the same
    month a year earlier. An empty slice still gives a row per measure, without values.
    """
    ctx = in_periods(dated(territory_context(cube, level, place, years)), None, months)
    order = Window.partitionBy("scope").orderBy(F.col("period").desc())
    last_two = ctx.withColumn("__r", F.row_number().over(order)).where(F.col("__r") <= 2)
    long = last_two.select("__r", "period", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures])).alias("x"))
    long = long.select("__r", "period", "x.measure", "x.v")
    agg = long.groupBy("measure").agg(
        F.max(F.when(F.col("__r") == 1, F.col("period"))).alias("latest_period"),
        F.max(F.when(F.col("__r") == 1, F.col("v"))).alias("latest"),
        F.max(F.when(F.col("__r") == 2, F.col("v"))).alias("previous"))
    asked = cube.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, measures))).alias("measure"))
    agg = asked.join(agg, "measure", "left")
    delta = F.when(F.col("previous") != 0, F.col("latest") - F.col("previous"))
    return agg.select(
        "measure", "latest_period", "latest", "previous", delta.alias("delta"),
        F.when(delta > 0, "up").when(delta < 0, "down").when(delta == 0, "flat").alias("direction"))


def year_over_year(cube: DataFrame, level: str = "departamento", place: str | None = None,
                       years=None, months=None, columns=(2022, 2023, 2024, 2025)) -> DataFrame:
    """Context unemployment rate per month with one column per year, if the slice spans years."""
    ctx = in_periods(dated(territory_context(cube, level, place, years)), None, months)
    spans = ctx.agg(F.count_distinct("year")).scalar() > 1
    return (ctx.where(spans).groupBy("month")
            .agg(*[F.max(F.when(F.col("year") == y, F.col("unemployment_rate"))).alias(f"rate_{y}")
                   for y in columns])
            .select(F.col("month").cast("int"), *[F.col(f"rate_{y}").cast("double") for y in columns])
            .orderBy("month"))


# ---------------------------------------------------------------------------- territories

def latest_by_territory(cube: DataFrame, measure: str = "unemployment_rate", level: str = "departamento",
                        years: Iterable[int] | None = None, months: Iterable[int] | None = None) -> DataFrame:
    """Each place's most recent non-null value of ``measure`` and its period."""
    label = PLACE_COLUMN[level]
    rows = in_periods(dated(cube).where(F.col("dimension") == level), years, months)
    rows = rows.where(F.col(label).isNotNull() & F.col(measure).isNotNull())
    return (rows.groupBy(F.col(label).alias("place"))
            .agg(F.max_by(F.col(measure), F.col("period")).cast("double").alias("value"),
                 F.max("period").alias("period")))


def territory_extremes(latest: DataFrame) -> DataFrame:
    """Places with the highest and lowest value; ties to the label that sorts first."""
    row = latest.agg(
        F.min_by(F.col("place"), F.struct(-F.col("value"), F.col("place"))).alias("hi_place"),
        F.max(F.col("value")).alias("hi_value"),
        F.min_by(F.col("place"), F.struct(F.col("value"), F.col("place"))).alias("lo_place"),
        F.min(F.col("value")).alias("lo_value"))
    out = row.select(F.explode(F.array(
        F.struct(F.lit("highest").alias("kind"), F.col("hi_place").alias("place"), F.col("hi_value").alias("value")),
        F.struct(F.lit("lowest").alias("kind"), F.col("lo_place").alias("place"), F.col("lo_value").alias("value")),
    )).alias("x")).select("x.*")
    return out.where(F.col("place").isNotNull())


def regional_gap(cube: DataFrame, years: Iterable[int] | None = None,
                 months: Iterable[int] | None = None) -> DataFrame:
    """Each department's latest unemployment rate minus the latest national rate, ascending."""
    national = in_periods(dated(cube).where(F.col("dimension") == "nacional"), years, months)
    national_rate = national.agg(F.max_by("unemployment_rate", "period")).scalar()
    deps = latest_by_territory(cube, "unemployment_rate", "departamento", years, months)
    return (deps.select(F.col("place").alias("DPTO_label"), F.col("value").alias("unemployment_rate"),
                        national_rate.cast("double").alias("national_rate"))
            .withColumn("gap", F.col("unemployment_rate") - F.col("national_rate"))
            .orderBy(F.col("gap").asc_nulls_last(), "DPTO_label"))


# ---------------------------------------------------------------------------- members, period means

def dimension_members(cube: DataFrame, dimension: str = "ciudad", label_column: str = "AREA_label",
                      year: int | None = None) -> DataFrame:
    """Choices a user can pick: labels of a breakdown, the years, the months of a year."""
    rows = dated(cube)
    labels = (rows.where((F.col("dimension") == dimension) & F.col(label_column).isNotNull())
              .select(F.lit("label").alias("kind"), F.col(label_column).alias("member")).distinct())
    yrs = rows.select(F.lit("year").alias("kind"), F.col("year").cast("string").alias("member")).distinct()
    chosen = F.lit(year) if year is not None else rows.agg(F.max("year")).scalar()
    mons = (rows.where(F.col("year") == chosen)
            .select(F.lit("month").alias("kind"), F.col("month").cast("string").alias("member")).distinct())
    return labels.unionByName(yrs).unionByName(mons)


def period_mean(df: DataFrame, label: str, measure: str, out: str = "mean_value",
                count_out: str | None = "n_values") -> DataFrame:
    """Plain mean of a monthly measure per non-null label over the slice's months (nulls skipped)."""
    aggs = [F.avg(F.col(measure)).cast("double").alias(out)]
    if count_out:
        aggs.append(F.count(F.col(measure)).alias(count_out))
    return df.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("label")).agg(*aggs)


def period_mean_by_category(cube: DataFrame, dimension: str = "educacion", label: str = "P3042_label",
                            measure: str = "employed", place_column: str | None = None,
                            place: str | None = None, years: Iterable[int] | None = None,
                            months: Iterable[int] | None = None) -> DataFrame:
    """Unweighted mean of a measure over the chosen months for each label of a breakdown."""
    rows = slice_cube(cube, dimension, years, months, place_column, place)
    return period_mean(rows, label, measure).orderBy(F.col("mean_value").asc_nulls_last(), "label")


def top_k(means: DataFrame, value: str, k: int, partition: Sequence[str] = ()) -> DataFrame:
    """The ``k`` largest values (nulls last, ties by label), ranked from 1."""
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc_nulls_last(), F.col("label").asc())
    return means.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_sectors_employed(cube: DataFrame, years=None, months=None, k: int = 14) -> DataFrame:
    """Sectors with the largest mean employment over the chosen months."""
    rows = in_periods(dated(cube).where(F.col("dimension") == "sector"), years, months)
    means = period_mean(rows, "RAMA2D_R4_label", "employed", "employed_mean", None)
    return (top_k(means, "employed_mean", k)
            .select(F.col("rank").cast("int"), F.col("label").alias("sector"), "employed_mean").orderBy("rank"))


def top_sectors_informal(cube: DataFrame, years=None, months=None, k: int = 10) -> DataFrame:
    """Sectors with the largest mean informality rate (a mean of monthly rates)."""
    rows = in_periods(dated(cube).where(F.col("dimension") == "sector"), years, months)
    means = period_mean(rows, "RAMA2D_R4_label", "informality_rate", "informality_mean", None)
    return (top_k(means, "informality_mean", k)
            .select(F.col("rank").cast("int"), F.col("label").alias("sector"), "informality_mean").orderBy("rank"))


def top_cities(cube: DataFrame, years=None, months=None, k: int = 12,
               measures: Sequence[str] = ("employed", "unemployed")) -> DataFrame:
    """Metro areas with the largest mean employed and mean unemployed, ``k`` each."""
    rows = in_periods(dated(cube).where(F.col("dimension") == "ciudad"), years, months)
    long = rows.where(F.col("AREA_label").isNotNull()).select(
        F.col("AREA_label").alias("label"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("v")) for m in measures])).alias("x"))
    means = long.groupBy("x.measure", "label").agg(F.avg("x.v").cast("double").alias("value"))
    return (top_k(means, "value", k, ["measure"])
            .select("measure", F.col("rank").cast("int"), F.col("label").alias("city"), "value")
            .orderBy("measure", "rank"))


# ---------------------------------------------------------------------------- population

def population_by_period(cube: DataFrame, place_column: str | None = None, place: str | None = None,
                         years=None, months=None) -> DataFrame:
    """Population per month from the sex breakdown, with the previous month's total."""
    rows = slice_cube(cube, "sexo", years, months, place_column, place)
    per = rows.groupBy("period").agg(F.sum("population").alias("population"))
    series = Window.partitionBy(F.lit(1)).orderBy("period")
    latest = per.agg(F.max("period")).scalar()
    return (per.withColumn("previous", F.lag("population").over(series))
            .withColumn("is_latest", F.col("period") == latest)
            .orderBy("period"))


def _share_last_two(rows: DataFrame, label: str, wanted: str, share: str) -> DataFrame:
    per = rows.groupBy("period").agg(
        F.sum(F.when(F.col(label) == wanted, F.col("population")).otherwise(0.0)).alias("__part"),
        F.sum("population").alias("__total"))
    recent = per.withColumn("__r", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(F.col("period").desc())))
    return (recent.where(F.col("__r") <= 2)
            .select(F.lit(share).alias("share"), "period",
                    F.when(F.col("__total") > 0, F.col("__part") / F.col("__total") * 100.0).alias("value")))


def category_share(cube: DataFrame, women: str = "Mujer", urban: str = "Urbano", years=None, months=None,
                   place_column: str | None = None, place: str | None = None) -> DataFrame:
    """Women's and urban shares of the population in the latest two periods."""
    sexes = slice_cube(cube, "sexo", years, months, place_column, place)
    zones = slice_cube(cube, "clase", years, months, place_column, place)
    return _share_last_two(sexes, "P3271_label", women, "women").unionByName(
        _share_last_two(zones, "CLASE_label", urban, "urban"))


def composition_shares(cube: DataFrame, years=None, months=None) -> DataFrame:
    """Mean population per sex and per zone, and each as a share of its breakdown's total."""
    parts = []
    for dimension, label in (("sexo", "P3271_label"), ("clase", "CLASE_label")):
        rows = in_periods(dated(cube).where(F.col("dimension") == dimension), years, months)
        parts.append(period_mean(rows, label, "population", "mean_population", None)
                     .withColumn("dimension", F.lit(dimension)))
    means = parts[0].unionByName(parts[1])
    total = F.sum("mean_population").over(Window.partitionBy("dimension"))
    return means.select("dimension", "label", "mean_population",
                        (F.col("mean_population") / total * 100.0).alias("share"))


def age_sex_pyramid(cube: DataFrame, measure: str = "population", level: str = "ciudad",
                    place: str | None = None, years=None, months=None) -> DataFrame:
    """A measure by age band and sex at the latest period, with each cell's share of the total."""
    rows = demographic_drilldown(cube, "sexo_edad", level, place, years, months)
    latest = rows.agg(F.max("period")).scalar()
    cells = (rows.where((F.col("period") == latest) & F.col("grupo_edad").isNotNull()
                        & F.col("P3271_label").isNotNull())
             .groupBy("grupo_edad", F.col("P3271_label").alias("sex"))
             .agg(F.sum(F.coalesce(F.col(measure), F.lit(0.0))).alias("value")))
    bands = F.array(*[F.lit(b) for b in AGE_BAND_NAMES])
    grid = cells.select("sex").distinct().select("sex", F.explode(bands).alias("grupo_edad"))
    full = grid.join(cells, ["grupo_edad", "sex"], "left").fillna(0.0, subset=["value"])
    total = full.agg(F.sum("value")).scalar()
    return (full.where(total > 0)
            .select("grupo_edad", "sex", F.col("value").cast("double"), (F.col("value") / total * 100.0).alias("share")))


# ---------------------------------------------------------------------------- method page, map offer

def cube_row_counts(cube: DataFrame) -> DataFrame:
    """Rows per breakdown with a readable title and the span of years."""
    return cube.groupBy("dimension").agg(
        F.initcap(F.regexp_replace(F.col("dimension"), "_", " ")).alias("title"),
        F.count(F.lit(1)).alias("rows"),
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"))


def available_indicators(cube: DataFrame, dimension: str = "ciudad", years=None, months=None) -> DataFrame:
    """Measures with at least one value in the slice, and how many values each has."""
    rows = in_periods(dated(cube).where(F.col("dimension") == dimension), years, months)
    counts = rows.agg(*[F.count(F.col(m)).alias(m) for m in MEASURES])
    long = counts.unpivot([], MEASURES, "measure", "n_values")
    return long.where(F.col("n_values") > 0).select("measure", F.col("n_values").cast("bigint"))


def publication_rows(cube: DataFrame, dimension: str = "departamento", label: str = "DPTO_label") -> DataFrame:
    """Rows of one breakdown at its latest period, with a non-null label."""
    rows = dated(cube).where(F.col("dimension") == dimension)
    latest = rows.agg(F.max("period")).scalar()
    return rows.where((F.col("period") == latest) & F.col(label).isNotNull())


# ---------------------------------------------------------------------------- gender and age gaps

def _sex_pivot(rows: DataFrame, women: str, men: str, measures: Sequence[str]) -> DataFrame:
    sex = F.col("P3271_label")
    aggs = [F.count_distinct(F.when(sex.isin(women, men), sex)).alias("__sexes")]
    for m in measures:
        aggs.append(F.max(F.when(F.col("P3271_label") == women, F.col(m))).alias(f"{m}__w"))
        aggs.append(F.max(F.when(F.col("P3271_label") == men, F.col(m))).alias(f"{m}__m"))
    return rows.groupBy("period").agg(*aggs)


def _income_gap(w: Column, m: Column) -> Column:
    return F.when((m > 0) & w.isNotNull(), (w - m) / m * 100.0)


def gender_gap_latest(cube: DataFrame, years=None, months=None, level: str = "ciudad", place: str | None = None,
                      women: str = "Mujer", men: str = "Hombre") -> DataFrame:
    """Women minus men at the latest period, and women's income relative to men's.

    One row; all its columns are null if a sex has no row at that period.
    """
    rows = demographic_drilldown(cube, "sexo", level, place, years, months)
    per = _sex_pivot(rows, women, men, ["unemployment_rate", "employment_rate", "informality_rate", "median_income"])
    per = per.select(
        "period", "__sexes",
        (F.col("unemployment_rate__w") - F.col("unemployment_rate__m")).alias("td_gap"),
        (F.col("employment_rate__w") - F.col("employment_rate__m")).alias("to_gap"),
        (F.col("informality_rate__w") - F.col("informality_rate__m")).alias("informality_gap"),
        _income_gap(F.col("median_income__w"), F.col("median_income__m")).alias("income_gap_pct"),
        (F.col("median_income__w").isNotNull() | F.col("median_income__m").isNotNull()).alias("__has_income"))
    latest = F.struct("period", "td_gap", "to_gap", "informality_gap", "income_gap_pct")
    both = F.col("__both") == 2
    return per.agg(
        F.max_by(F.col("__sexes"), F.col("period")).alias("__both"),
        F.max_by(latest, F.col("period")).alias("x"),
        F.max_by(F.col("income_gap_pct"), F.when(F.col("__has_income"), F.col("period"))).alias("income_gap_pct_last"),
    ).select(*[F.when(both, F.col(f"x.{c}")).alias(c) for c in ("period", "td_gap", "to_gap", "informality_gap", "income_gap_pct")],
             F.when(both, F.col("income_gap_pct_last")).alias("income_gap_pct_last"))


def gender_gap_series(cube: DataFrame, years=None, months=None, women: str = "Mujer", men: str = "Hombre") -> DataFrame:
    """Women's and men's unemployment rate per month and their difference."""
    rows = in_periods(dated(cube).where(F.col("dimension") == "sexo"), years, months)
    per = _sex_pivot(rows, women, men, ["unemployment_rate"])
    return (per.select("period", F.col("unemployment_rate__w").alias("td_women"),
                       F.col("unemployment_rate__m").alias("td_men"))
            .withColumn("gap", F.col("td_women") - F.col("td_men")).orderBy("period"))


def series_by_sex(cube: DataFrame, years=None, months=None, level: str = "ciudad", place: str | None = None) -> DataFrame:
    """Monthly informality rate and median income per sex."""
    rows = demographic_drilldown(cube, "sexo", level, place, years, months)
    return (rows.where(F.col("P3271_label").isNotNull())
            .select("period", F.col("P3271_label").alias("sex"), "informality_rate", "median_income")
            .orderBy("period", "sex"))


def youth_gap(cube: DataFrame, years=None, months=None) -> DataFrame:
    """Mean unemployment rate of 15-28 against 29 and over."""
    rows = in_periods(dated(cube).where(F.col("dimension") == "edad_brecha"), years, months)
    means = period_mean(rows, "grupo_edad_brecha", "unemployment_rate", "mean_unemployment_rate", None)
    return means.select(F.col("label").alias("grupo_edad_brecha"), "mean_unemployment_rate")


# ---------------------------------------------------------------------------- minimum wage

def income_vs_minimum_wage(cube: DataFrame, wages: DataFrame, years=None, months=None) -> DataFrame:
    """Mean employed and mean median income per education level against the minimum wage."""
    rows = in_periods(dated(cube).where(F.col("dimension") == "educacion"), years, months)
    wage_year = (rows.groupBy("year").count()
                 .agg(F.max_by("year", F.struct(F.col("count"), -F.col("year")))).scalar())
    latest_amount = wages.agg(F.max_by("amount", "year")).scalar()
    listed = wages.where(F.col("year") == wage_year).agg(F.max("amount")).scalar()
    minimum = F.coalesce(listed, latest_amount)
    means = (rows.where(F.col("P3042_label").isNotNull())
             .groupBy(F.col("P3042_label").alias("education"))
             .agg(F.avg("employed").cast("double").alias("employed_mean"),
                  F.avg("median_income").cast("double").alias("income_mean")))
    return means.select(
        "education", "employed_mean", "income_mean", wage_year.cast("int").alias("wage_year"),
        minimum.cast("double").alias("minimum_wage"),
        F.when(F.col("income_mean").isNotNull(), F.col("income_mean") < minimum).alias("below_minimum"))


def minimum_wage_series(cube: DataFrame, wages: DataFrame, years=None, months=None) -> DataFrame:
    """One row per month spanning the income series, each with its year's minimum wage."""
    income = series_by_sex(cube, years, months).where(F.col("median_income").isNotNull())
    span = income.agg(F.min("period").alias("lo"), F.max("period").alias("hi")).where(F.col("lo").isNotNull())
    cal = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("period"))
    latest_amount = wages.agg(F.max_by("amount", "year")).scalar()
    listed = wages.select(F.col("year").alias("__y"), F.col("amount"))
    return (cal.join(listed, F.year("period") == F.col("__y"), "left")
            .select("period", F.coalesce(F.col("amount"), latest_amount).cast("double").alias("minimum_wage"))
            .orderBy("period"))
