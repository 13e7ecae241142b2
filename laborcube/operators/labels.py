"""Attach text labels to coded survey columns.

Each labelled variable is one left equi-join with its part of the dictionary. Spark broadcasts a
part when it is small and shuffles it when it is not, so there is one way for every size. The
pairs are written once to the shared work folder: the joins then read a finished table of known
size, where each would otherwise clean the dictionary again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborcube.schema import LABELLED_VARIABLES
from laborcube.session import fresh_path


def code_text(variable: str) -> Column:
    """Text form of a code: integers in plain decimal, text as it is."""
    return F.col(variable).cast("string")


def apply_labels(persons: DataFrame, mappings: DataFrame,
                 variables: Iterable[str] = LABELLED_VARIABLES) -> DataFrame:
    """Add ``<V>_label`` beside each listed coded column ``V``, keeping the codes.

    The label is that of the mapping pair whose code equals the text form of the value;
    unknown codes and nulls get a null label. ``mappings`` has one label per variable and code.
    Variables absent from the data or from the mappings are skipped. Rows are unchanged otherwise.
    """
    wanted = [v for v in variables if v in persons.columns]
    if not wanted:
        return persons
    path = fresh_path(persons.sparkSession, "labels")
    mappings.where(F.col("variable").isin(wanted)).select("variable", "code", "label").write.parquet(path)
    lookup = persons.sparkSession.read.schema("variable string, code string, label string").parquet(path)
    known = {r["variable"] for r in lookup.select("variable").distinct().collect()}
    out = persons
    for v in (v for v in wanted if v in known):
        part = lookup.where(F.col("variable") == v).select(
            F.col("code").alias(f"__code_{v}"), F.col("label").alias(f"{v}_label"))
        out = out.join(part, code_text(v) == F.col(f"__code_{v}"), "left").drop(f"__code_{v}")
    return out
