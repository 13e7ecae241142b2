"""Named queries over a folder of tables.

Each query takes ``(spark, folder)`` where ``folder`` holds the Parquet tables
``survey_persons``, ``codebook_entries``, ``official_grid``, ``official_unemployment``,
``minimum_wages``, ``region_shapes`` and ``city_points``, and returns a DataFrame. The
cube-based queries share the cube of the folder, built once per session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborcube.functions import recodes
from laborcube.functions.formality import formal_employment, formal_sector, health_cover, pension_cover
from laborcube.functions.periods import month_abbreviation, month_from_abbreviation, period
from laborcube.functions.text import measure_text, shorten
from laborcube.operators import analytics as an
from laborcube.operators import codebook as cb
from laborcube.operators import profile
from laborcube.operators.joins import null_safe_join
from laborcube.operators.labels import apply_labels as label_persons
from laborcube.operators.measures import (
    dimension_indicators as one_breakdown, labour_totals as labour_totals_by, population_totals as population_totals_by,
    ratio, with_formality,
)
from laborcube.operators.median import approx_weighted_median, valid_pair, weighted_median
from laborcube.plans import pipeline
from laborcube.plans.dashboard import VIEWS, Selection, view_payload, view_tables
from laborcube.schema import LABELLED_VARIABLES, PERSON_KEY, WAVE_COLUMN_NAMES
from laborcube.session import fresh_path, read_table


# ---------------------------------------------------------------------------- codebook


def codebook_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """(variable, code) pairs the dictionary gives more than once."""
    return cb.codebook_conflicts(pipeline.codebook(spark, folder))


def label_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Code-to-label pairs of every coded variable, with their source; also written as JSON."""
    maps = pipeline.mappings(spark, folder)
    cb.mappings_by_variable(maps).coalesce(1).write.json(fresh_path(spark, "label-mappings"))
    return maps


def variable_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """One metadata row per dictionary variable; also written as a table."""
    path = fresh_path(spark, "variable-metadata")
    cb.variable_metadata(cb.clean_codebook(pipeline.codebook(spark, folder))).write.parquet(path)
    return spark.read.parquet(path)


def codebook_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, variables and coded variables of the clean dictionary."""
    return cb.codebook_stats(cb.clean_codebook(pipeline.codebook(spark, folder)))


def apply_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Person rows with a label beside each coded column."""
    people = pipeline.persons(spark, folder)
    out = label_persons(people, pipeline.mappings(spark, folder), LABELLED_VARIABLES)
    labels = [f"{v}_label" for v in LABELLED_VARIABLES]
    return out.select(*PERSON_KEY, "year", "MES", *LABELLED_VARIABLES,
                      *[F.col(c) if c in out.columns else F.lit(None).cast("string").alias(c) for c in labels])


# ---------------------------------------------------------------------------- recodes

def _counted(df: DataFrame, keys: list[str], extra) -> DataFrame:
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), F.sum("FEX_C18").alias("weight"))
            .select(*keys, *extra, "n_rows", F.col("weight").cast("double")))


def sector_recode(spark: SparkSession, folder: str) -> DataFrame:
    """Each industry division's broad sector, with its rows and weight."""
    df = read_table(spark, folder, "survey_persons").select(F.col("RAMA2D_R4").cast("int"), "FEX_C18")
    return _counted(df, ["RAMA2D_R4"], [recodes.sector("RAMA2D_R4").alias("sector")])


def demographic_recodes(spark: SparkSession, folder: str) -> DataFrame:
    """Education level, sex and zone labels per combination of codes, with rows and weight."""
    df = read_table(spark, folder, "survey_persons").select(
        F.col("P3042").cast("int"), F.col("P3271").cast("int"), F.col("CLASE").cast("int"), "FEX_C18")
    return _counted(df, ["P3042", "P3271", "CLASE"], [
        recodes.education_level("P3042").alias("education_level"),
        recodes.fixed_label("P3271", recodes.SEX_LABELS).alias("sex"),
        recodes.fixed_label("CLASE", recodes.ZONE_LABELS).alias("zone")])


def age_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Five-year band of each age, with rows and weight."""
    df = read_table(spark, folder, "survey_persons").select(F.col("P6040").cast("int"), "FEX_C18")
    return _counted(df, ["P6040"], [recodes.age_band("P6040").alias("grupo_edad")])


def youth_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Youth band of each age, with rows and weight."""
    df = read_table(spark, folder, "survey_persons").select(F.col("P6040").cast("int"), "FEX_C18")
    return _counted(df, ["P6040"], [recodes.youth_band("P6040").alias("grupo_edad_brecha")])


# ---------------------------------------------------------------------------- formality

def classify_formal_sector(spark: SparkSession, folder: str) -> DataFrame:
    """Formal-sector verdict per person."""
    df = pipeline.persons(spark, folder)
    return df.select(*PERSON_KEY, "year", "MES", "P6430", formal_sector("year").alias("formal_sector"))


def classify_formal_employment(spark: SparkSession, folder: str) -> DataFrame:
    """Health cover, pension cover and formal-employment verdict per person."""
    df = pipeline.persons(spark, folder)
    return df.select(*PERSON_KEY, "year", "MES", "P6430", health_cover().cast("int").alias("health"),
                     pension_cover().cast("int").alias("pension"),
                     formal_employment("year").alias("formal_employment"))


# ---------------------------------------------------------------------------- estimates

def national_monthly_rates(spark: SparkSession, folder: str) -> DataFrame:
    """National unemployment, employment and participation rates per month."""
    totals = labour_totals_by(pipeline.persons(spark, folder), [])
    return totals.select(
        F.col("year").cast("int"), F.col("month").cast("int"),
        "working_age", "employed", "unemployed",
        ratio(F.col("unemployed"), F.col("employed") + F.col("unemployed")).alias("unemployment_rate"),
        ratio(F.col("employed"), F.col("working_age")).alias("employment_rate"),
        ratio(F.col("employed") + F.col("unemployed"), F.col("working_age")).alias("participation_rate"))


def population_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Population, labour force and inactive by department and month, all ages."""
    out = population_totals_by(pipeline.labelled(spark, folder, variables=["DPTO"]), ["DPTO_label"])
    return out.select(F.col("year").cast("int"), F.col("month").cast("int"), "DPTO_label",
                      "population", "labour_force", "inactive")


def labour_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Working-age, employed, unemployed and informal totals by sex and month."""
    out = labour_totals_by(pipeline.labelled(spark, folder, variables=["P3271"]), ["P3271_label"])
    return out.select(F.col("year").cast("int"), F.col("month").cast("int"), "P3271_label",
                      "working_age", "employed", "unemployed", "informal")


def informality_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """National informality rate of the employed per month; unknown formality kept apart."""
    df = with_formality(pipeline.persons(spark, folder))
    df = df.where(F.col("P6040") >= 15).withColumn("month", F.col("MES"))
    employed = F.col("OCI") == 1
    w = F.col("FEX_C18")
    out = df.groupBy("year", "month").agg(
        F.sum(F.coalesce(F.col("OCI").cast("double"), F.lit(0.0)) * w).alias("employed"),
        F.sum(F.when(employed & (F.col("formal_employment") == 0), w).otherwise(0.0)).alias("informal"),
        F.sum(F.when(employed & F.col("formal_employment").isNull(), w).otherwise(0.0)).alias("unknown"))
    return out.select(F.col("year").cast("int"), F.col("month").cast("int"), "employed", "informal", "unknown",
                      ratio(F.col("informal"), F.col("employed")).alias("informality_rate"))


def _department_incomes(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and number of the employed by department, month and valid income; null stands for all other incomes.

    Written to the shared folder, so that counts and medians come from one scan of the people.
    """
    people = pipeline.labelled(spark, folder, variables=["DPTO"])
    valid = valid_pair(F.col("P6500"), F.col("FEX_C18"))
    sums = people.where((F.col("OCI") == 1) & F.col("DPTO_label").isNotNull()).groupBy(
        "year", F.col("MES").alias("month"), "DPTO_label", F.when(valid, F.col("P6500").cast("double")).alias("P6500")).agg(
        F.sum(F.when(valid, F.col("FEX_C18"))).alias("FEX_C18"), F.count_if(valid).alias("n_valid"))
    path = fresh_path(spark, "department-incomes")
    sums.write.parquet(path)
    return spark.read.parquet(path)


def _with_valid_counts(incomes: DataFrame, medians: DataFrame) -> DataFrame:
    keys = ["year", "month", "DPTO_label"]
    out = null_safe_join(incomes.groupBy(*keys).agg(F.sum("n_valid").alias("n_valid")), medians, keys, "left")
    return out.select(F.col("year").cast("int"), F.col("month").cast("int"), "DPTO_label",
                      F.col("median_income").cast("double"), F.col("n_valid").cast("bigint"))


def median_income_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Exact weighted median income of the employed by department and month."""
    incomes = _department_incomes(spark, folder)
    return _with_valid_counts(incomes, weighted_median(incomes, ["year", "month", "DPTO_label"], "P6500", "FEX_C18", "median_income"))


def approx_median_income(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted median income within 1% rank error, by department and month."""
    incomes = _department_incomes(spark, folder)
    return _with_valid_counts(incomes, approx_weighted_median(incomes, ["year", "month", "DPTO_label"], "P6500", "FEX_C18", "median_income"))


def dimension_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """All twelve measures of the sex breakdown by year and month."""
    return one_breakdown(pipeline.labelled(spark, folder), ["P3271_label"], "sexo")


def inactivity_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the working-age population outside the labour force, by department and month."""
    rows = pipeline.cube(spark, folder).where(F.col("dimension") == "departamento")
    return rows.select("year", "month", "DPTO_label",
                       ratio(F.col("inactive"), F.col("working_age")).alias("inactivity_rate"))


# ---------------------------------------------------------------------------- cube analytics

def slice_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Women and men of Bogotá, D.C. in 2024 and 2025."""
    return an.slice_cube(pipeline.cube(spark, folder)).drop("period")


def territory_context(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly series of Bogotá, D.C., or the national series."""
    return an.territory_context(pipeline.cube(spark, folder)).drop("period")


def demographic_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Sex and age breakdown of the Bogotá metro area, or its national version."""
    return an.demographic_drilldown(pipeline.cube(spark, folder)).drop("period")


def trend_series(spark: SparkSession, folder: str) -> DataFrame:
    """National monthly rates over every month, June marked."""
    return an.trend_series(pipeline.cube(spark, folder))


def kpi_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Headline measures for June: latest, a year earlier and the change."""
    return an.kpi_deltas(pipeline.cube(spark, folder))


def latest_by_territory(spark: SparkSession, folder: str) -> DataFrame:
    """Each department's most recent unemployment rate."""
    return an.latest_by_territory(pipeline.cube(spark, folder))


def territory_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Departments with the highest and the lowest latest unemployment rate."""
    return an.territory_extremes(an.latest_by_territory(pipeline.cube(spark, folder)))


def regional_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Each department's latest unemployment rate against the national one."""
    return an.regional_gap(pipeline.cube(spark, folder))


def dimension_members(spark: SparkSession, folder: str) -> DataFrame:
    """Metro areas, years and months of the latest year, as choices."""
    return an.dimension_members(pipeline.cube(spark, folder))


def year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """National unemployment rate by calendar month, one column per year."""
    return an.year_over_year(pipeline.cube(spark, folder))


def period_mean_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Mean employed per education label over all months."""
    return an.period_mean_by_category(pipeline.cube(spark, folder))


def top_sectors_employed(spark: SparkSession, folder: str) -> DataFrame:
    """The fourteen sectors with the most employed on average."""
    return an.top_sectors_employed(pipeline.cube(spark, folder))


def top_sectors_informal(spark: SparkSession, folder: str) -> DataFrame:
    """The ten sectors with the highest mean informality rate."""
    return an.top_sectors_informal(pipeline.cube(spark, folder))


def top_cities(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve metro areas with the most employed and with the most unemployed on average."""
    return an.top_cities(pipeline.cube(spark, folder))


def population_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly population from the sex breakdown, with the previous month's."""
    return an.population_by_period(pipeline.cube(spark, folder))


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Women's and urban shares in the latest two months."""
    return an.category_share(pipeline.cube(spark, folder))


def composition_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Mean population split by sex and by zone."""
    return an.composition_shares(pipeline.cube(spark, folder))


def age_sex_pyramid(spark: SparkSession, folder: str) -> DataFrame:
    """National population pyramid at the latest month."""
    return an.age_sex_pyramid(pipeline.cube(spark, folder))


def cube_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and year span per breakdown."""
    return an.cube_row_counts(pipeline.cube(spark, folder))


def available_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Measures with values in the metro-area breakdown."""
    return an.available_indicators(pipeline.cube(spark, folder))


def gender_gap_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Gender gaps at the latest month, nationally."""
    return an.gender_gap_latest(pipeline.cube(spark, folder))


def gender_gap_series(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly gap between women's and men's unemployment rates."""
    return an.gender_gap_series(pipeline.cube(spark, folder))


def series_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly informality rate and median income per sex."""
    return an.series_by_sex(pipeline.cube(spark, folder))


def youth_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Mean unemployment rate of 15-28 against 29 and over."""
    return an.youth_gap(pipeline.cube(spark, folder))


def income_vs_minimum_wage(spark: SparkSession, folder: str) -> DataFrame:
    """Mean employed and income per education level against the minimum wage."""
    return an.income_vs_minimum_wage(pipeline.cube(spark, folder), read_table(spark, folder, "minimum_wages"))


def minimum_wage_series(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly minimum wage across the span of the income series."""
    return an.minimum_wage_series(pipeline.cube(spark, folder), read_table(spark, folder, "minimum_wages"))


def period_columns(spark: SparkSession, folder: str) -> DataFrame:
    """First-day date and Spanish abbreviation of every cube month, and the way back."""
    months = (pipeline.cube(spark, folder).where(F.col("year").isNotNull() & F.col("month").isNotNull())
              .select("year", "month").distinct())
    return (months.select("year", "month", period("year", "month").alias("period"),
                          month_abbreviation("month").alias("month_abbr"))
            .withColumn("month_back", month_from_abbreviation("month_abbr")))


# ---------------------------------------------------------------------------- places


# ---------------------------------------------------------------------------- reconciliation


# ---------------------------------------------------------------------------- profiles

def load_survey_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Typed person rows of 2022-2025 with two-digit place codes."""
    return pipeline.persons(spark, folder)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Presence, type and nulls of the key survey columns."""
    return profile.column_profile(pipeline.persons(spark, folder))


def value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per value of month, status flags and metro-area code."""
    return profile.value_frequencies(pipeline.persons(spark, folder))


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptive statistics of weight and income."""
    return profile.numeric_summary(pipeline.persons(spark, folder))


# ---------------------------------------------------------------------------- dashboard

def serve_dashboard_view(spark: SparkSession, folder: str) -> DataFrame:
    """Chart tables of every dashboard view for the default selection, as JSON rows."""
    cube = pipeline.cube(spark, folder)
    wages = read_table(spark, folder, "minimum_wages")
    shapes = read_table(spark, folder, "region_shapes")
    points = read_table(spark, folder, "city_points")
    parts = [view_payload(v, view_tables(cube, v, Selection(), wages, shapes, points)) for v in VIEWS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
