"""Survey wave readers: the person table, or yearly CSV files, as one typed DataFrame.

Values keep their declared types: identifiers ``bigint``, answer codes ``int``, income
and weight ``double``, and place and occupation codes text with two-digit place codes.
Everything is a projection over the scan, so Spark prunes columns and pushes the year
filter into the Parquet reader.
"""

from __future__ import annotations

import logging
import os
import warnings
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborcube.schema import DEFAULT_YEARS, SOURCE_COLUMN_NAMES, WAVE_COLUMN_NAMES, WAVE_COLUMNS
from laborcube.session import path_exists

log = logging.getLogger(__name__)

# Cell texts that stand for a missing value in delivered CSV files. An empty unquoted
# cell is null too; a quoted empty text ("") is an empty text value.
NULL_TOKENS = ["NA", "N/A"]
# The CSV reader's own null marker is set to a character no survey file contains, so that
# unquoted empty cells (null) and quoted empty texts ("") stay distinguishable.
_NO_NULL_MARKER = "\u0000"
_TYPES = dict(WAVE_COLUMNS)


def pad_place_code(c: Column) -> Column:
    """Zero-pad a place code shorter than two characters ('5' -> '05'); others unchanged."""
    text = c.cast("string")
    return F.when(F.length(text) < 2, F.lpad(text, 2, "0")).otherwise(text)


def _notice(msg: str) -> None:
    log.warning(msg)
    warnings.warn(msg, stacklevel=3)


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    """Raise ``KeyError`` naming every required column ``df`` lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise KeyError(f"{what} lacks required columns: {', '.join(missing)}")


def typed_waves(df: DataFrame, extra_columns: Iterable[str] = ()) -> DataFrame:
    """Project the survey columns in published order with declared types and padded places.

    ``extra_columns`` (such as a delivery time) are carried along unchanged at the end.
    """
    out = []
    for name, dtype in WAVE_COLUMNS:
        c = F.col(name)
        if name in ("DPTO", "AREA"):
            c = pad_place_code(c)
        elif df.schema[name].dataType != dtype:
            c = c.cast(dtype)
        out.append(c.alias(name))
    return df.select(*out, *[F.col(c) for c in extra_columns])


def load_survey_waves(persons: DataFrame, years: Iterable[int] = DEFAULT_YEARS,
                      year_column: str = "wave_year", extra_columns: Iterable[str] = ()) -> DataFrame:
    """Rows of the listed yearly waves as one typed table, tagged ``year``.

    Every input row is kept, repeats included. A listed year without rows is skipped with
    a notice; if none of them has rows the load fails.
    """
    years = [int(y) for y in years]
    require_columns(persons, [*SOURCE_COLUMN_NAMES, year_column], "person table")
    selected = persons.where(F.col(year_column).isin(years)).withColumn("year", F.col(year_column).cast("int"))
    # Which waves exist: one probe per year that stops at its first row. The year filter
    # reaches the Parquet reader, so files and row groups of other years are skipped.
    probes = [persons.where(F.col(year_column) == y).select(F.lit(y).alias("y")).limit(1) for y in years]
    present = {r[0] for r in reduce(DataFrame.unionByName, probes).collect()} if probes else set()
    for y in years:
        if y not in present:
            _notice(f"wave {y}: no rows, skipped")
    if not present:
        raise ValueError(f"no rows for any of the years {years}")
    return typed_waves(selected, extra_columns)


def wave_csv_path(folder: str, year: int) -> str:
    """Location of one year's delivered CSV file (a folder of parts)."""
    return os.path.join(folder, f"geih_{year}.csv")


def write_wave_csv(waves: DataFrame, folder: str, year: int, encoding: str = "ISO-8859-1",
                   column_order: list[str] | None = None) -> str:
    """Write one year's rows as a headed CSV file in ``encoding``; returns its path.

    Cells are written as text exactly as given (surrounding spaces kept): a null is an
    empty cell and an empty text is written quoted (""), so callers choose how missing
    values look.
    """
    cols = column_order or [c for c in waves.columns if c != "year"]
    path = wave_csv_path(folder, year)
    (waves.select(*[F.col(c).cast("string").alias(c) for c in cols])
     .write.mode("overwrite")
     .option("header", True).option("encoding", encoding)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path


def _typed_cell(name: str) -> Column:
    """Declared type of a text cell; null tokens and unparsable cells become null."""
    raw = F.col(name)
    cell = F.when(raw.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(raw)
    dtype = _TYPES[name]
    if dtype.typeName() == "string":
        return cell.alias(name)
    return cell.try_cast(dtype).alias(name)


def read_wave_csv(spark: SparkSession, folder: str, years: Iterable[int] = DEFAULT_YEARS,
                  encoding: str = "ISO-8859-1") -> DataFrame:
    """Read yearly CSV files by header name into the typed wave table.

    Each year's file is read on its own, so its header binds its own column order; every
    cell is read as text and cast to the declared type, with null tokens and unparsable
    cells as null. The year comes from the file. Missing years are skipped with a notice.
    """
    parts = []
    for year in [int(y) for y in years]:
        path = wave_csv_path(folder, year)
        if not path_exists(spark, path):
            _notice(f"wave {year}: no file at {path}, skipped")
            continue
        raw = (spark.read.option("header", True).option("encoding", encoding)
               .option("inferSchema", False).option("nullValue", _NO_NULL_MARKER)
               .option("mode", "PERMISSIVE").csv(path))
        require_columns(raw, SOURCE_COLUMN_NAMES, f"wave file {path}")
        typed = raw.select(*[_typed_cell(c) for c in SOURCE_COLUMN_NAMES]).withColumn("year", F.lit(year))
        parts.append(typed)
    if not parts:
        raise ValueError(f"no wave files for any of the years {list(years)}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return typed_waves(out).select(*WAVE_COLUMN_NAMES)
