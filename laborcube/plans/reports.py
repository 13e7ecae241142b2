"""Named reports over a folder of tables, beside those of :mod:`laborcube.plans.queries`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laborcube.operators import (calibration, imputation, income_summaries, pay_gap, places, precision, screening, seasonal,
                                 social)
from laborcube.operators.codebook import clean_codebook
from laborcube.operators.period_cube import PERIOD_COLUMNS, period_cube
from laborcube.plans import pipeline, queries
from laborcube.schema import DEFAULT_YEARS, SOURCE_COLUMN_NAMES
from laborcube.session import fresh_path, read_table
from laborcube.sources import cube_store
from laborcube.sources.official import reshape_official_table
from laborcube.sources.waves import load_survey_waves


def build_period_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The cube over rolling quarters and calendar years, stored as a new version and read back."""
    root = fresh_path(spark, "period-cube")
    version = cube_store.write_cube(period_cube(pipeline.labelled(spark, folder)), root, PERIOD_COLUMNS, ["period_type", "dimension"])
    return spark.read.parquet(version).select(*PERIOD_COLUMNS)


def rate_precision(spark: SparkSession, folder: str) -> DataFrame:
    """The cube's rates with their sampling errors; cells too imprecise to publish are flagged."""
    return precision.rate_precision(pipeline.labelled(spark, folder), read_table(spark, folder, "survey_design"))


def estimate_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's national rates changed as late records arrived."""
    raw = read_table(spark, folder, "survey_persons")
    return social.estimate_revisions(load_survey_waves(raw, DEFAULT_YEARS, extra_columns=["delivered_at"]))


def household_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Households and dwellings by department and month, their size and the share without a worker."""
    return social.household_profile(pipeline.labelled(spark, folder, variables=["DPTO"]))


def report_unmapped_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Survey codes without a label and survey columns that the dictionary doesn't document."""
    clean = clean_codebook(pipeline.codebook(spark, folder))
    return social.unmapped_codes(pipeline.persons(spark, folder), pipeline.mappings(spark, folder), clean, SOURCE_COLUMN_NAMES)


def income_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Percentiles, mean and Gini index of labour income by department and year, and nationally."""
    return social.income_distribution(pipeline.labelled(spark, folder, variables=["DPTO"]))


def youth_neet(spark: SparkSession, folder: str) -> DataFrame:
    """Young people who neither work nor study, by department, sex and month."""
    return social.youth_neet(pipeline.labelled(spark, folder, variables=["DPTO", "P3271"]))


def informality_by_sector_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly informality of each broad sector, unknown formality kept apart."""
    return social.informality_by_sector(pipeline.labelled(spark, folder, variables=["RAMA2D_R4"]))


def calibrate_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Survey weights that meet the published totals of each month, departments keeping their shares."""
    official = reshape_official_table(read_table(spark, folder, "official_grid"))
    return calibration.calibrate_weights(pipeline.persons(spark, folder), official)


def median_income_precision(spark: SparkSession, folder: str) -> DataFrame:
    """A 95% confidence interval for every median income in the cube."""
    return precision.median_income_precision(pipeline.labelled(spark, folder), read_table(spark, folder, "survey_design"), pipeline.cube(spark, folder))


def check_city_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each metro area's map point lies in its own department."""
    people = pipeline.labelled(spark, folder, variables=["AREA"])
    return places.check_city_locations(queries.geocode_cities(spark, folder), read_table(spark, folder, "region_shapes"), people)


def store_income_summaries(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Build the income summaries of a folder's people, store them as a new version under ``root`` and read them back."""
    summaries = income_summaries.income_summaries(pipeline.labelled(spark, folder))
    version = cube_store.write_cube(summaries, root, income_summaries.SUMMARY_COLUMNS, ["year"], growing=True)
    return spark.read.parquet(version)


def slice_median_income(spark: SparkSession, folder: str) -> DataFrame:
    """Median income by year and education, answered from stored summaries."""
    summaries = store_income_summaries(spark, folder, fresh_path(spark, "income-summaries"))
    return income_summaries.slice_median_income(summaries)


def seasonally_adjusted_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rates of the country, departments and cities without their yearly pattern."""
    return seasonal.seasonally_adjusted_rates(pipeline.cube(spark, folder))


def explain_pay_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's pay gap between men and women, split into what education, sector and age explain."""
    return pay_gap.explain_pay_gap(pipeline.labelled(spark, folder, variables=["P3042", "RAMA2D_R4"]))


def impute_income(spark: SparkSession, folder: str) -> DataFrame:
    """Incomes of all employed people, missing ones taken from the most similar respondent."""
    return imputation.impute_income(pipeline.persons(spark, folder))


def screen_survey_records(spark: SparkSession, folder: str) -> DataFrame:
    """How many records fail each check; sound and faulty records are written as tables of their own."""
    people = pipeline.labelled(spark, folder, variables=["DPTO"])
    return screening.screen_records(people, fresh_path(spark, "screened-records"))
