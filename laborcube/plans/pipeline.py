"""Shared steps of the jobs: read a folder of tables, clean the codebook, label, build the cube.

A folder of tables holds ``survey_persons``, ``codebook_entries`` and the small lookup
tables as Parquet. Every function is lazy except where noted; the cube of a folder is
built once per session and kept (it is bounded by the breakdowns and months, not by the
number of persons), so analytics over it do not rebuild it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from laborcube.operators.codebook import clean_codebook, label_mappings
from laborcube.operators.cube import add_bands, indicator_cube
from laborcube.operators.labels import apply_labels
from laborcube.operators.measures import with_formality
from laborcube.schema import DEFAULT_YEARS, LABELLED_VARIABLES
from laborcube.session import read_table, table_version, work_dir
from laborcube.sources.waves import load_survey_waves

_CUBES: dict[tuple[str, str], tuple[list[tuple], DataFrame]] = {}


def persons(spark: SparkSession, folder: str, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Typed person rows of the listed waves (all rows, repeats included)."""
    return load_survey_waves(read_table(spark, folder, "survey_persons"), years)


def codebook(spark: SparkSession, folder: str) -> DataFrame:
    """The raw dictionary sheet."""
    return read_table(spark, folder, "codebook_entries")


def mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Code-to-label pairs from the clean dictionary plus the fixed supplements."""
    return label_mappings(clean_codebook(codebook(spark, folder)))


def labelled(spark: SparkSession, folder: str, years: Iterable[int] = DEFAULT_YEARS,
             variables: Iterable[str] = LABELLED_VARIABLES) -> DataFrame:
    """Person rows with labels, age bands and the formal-employment flag."""
    people = persons(spark, folder, years)
    return with_formality(add_bands(apply_labels(people, mappings(spark, folder), variables)))


def labelled_from(people: DataFrame, maps: DataFrame) -> DataFrame:
    """Label given person rows with given mappings, plus bands and formality."""
    return with_formality(add_bands(apply_labels(people, maps)))


def cube(spark: SparkSession, folder: str) -> DataFrame:
    """The indicator cube over all person rows of a folder, built once per session and state of its tables.

    The cube is checkpointed into the session's shared work folder: later queries (and
    their subqueries) read the small materialised cube instead of recomputing its
    lineage, and a lost executor does not send them back to the person table.
    """
    work_dir(spark)
    key = (spark.sparkContext.applicationId, folder)
    versions = [table_version(spark, folder, name) for name in ("survey_persons", "codebook_entries")]
    if key not in _CUBES or _CUBES[key][0] != versions:
        _CUBES[key] = versions, indicator_cube(labelled(spark, folder)).checkpoint(eager=True)
    return _CUBES[key][1]
