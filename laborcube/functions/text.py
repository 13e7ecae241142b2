"""Text expressions: white-space trimming, accent-free place keys and display formats.

Spark has no Unicode normalisation function, so accents are folded by a vectorised function.
It is meant for place names, of which there are few; nothing else here leaves the JVM.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Java regex: any Unicode white space at either end of a text.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_ANY_SPACE_RUN = r"(?U)\s+"


def trim_all(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (spaces, tabs, no-break spaces)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


@F.pandas_udf(StringType())
def fold_accents(names: pd.Series) -> pd.Series:
    """Decompose each text by Unicode compatibility (NFKD) and drop its combining marks."""
    return names.str.normalize("NFKD").map(lambda n: "".join(x for x in n if not unicodedata.combining(x)), na_action="ignore")


def geo_key(c: Column | str) -> Column:
    """Join key for place names: accents folded, upper case, dots as spaces, spaces collapsed.

    A null name gives the empty key.
    """
    col = F.col(c) if isinstance(c, str) else c
    text = F.upper(fold_accents(F.coalesce(col, F.lit(""))))
    text = F.regexp_replace(text, r"\.", " ")
    return trim_all(F.regexp_replace(text, _ANY_SPACE_RUN, " "))


def _plain_number(value: Column, decimals: int) -> Column:
    """Fixed-point text with ``decimals`` places and no thousands separator."""
    return F.regexp_replace(F.format_number(value, decimals), ",", "")


def compact_count(value: Column) -> Column:
    """'x.xx M' from a million up, 'x.x K' from a thousand up, else whole with separators."""
    size = F.abs(value)
    return (F.when(size >= 1_000_000, F.concat(_plain_number(value / 1_000_000, 2), F.lit(" M")))
            .when(size >= 1_000, F.concat(_plain_number(value / 1_000, 1), F.lit(" K")))
            .otherwise(F.format_number(value, 0)))


def measure_text(value: Column, kind: str) -> Column:
    """Display text of a measure: rates 'x.x%', money '$' + count form, counts compact; 's/d' if null."""
    if kind == "rate":
        text = F.concat(_plain_number(value, 1), F.lit("%"))
    elif kind == "money":
        text = F.concat(F.lit("$"), compact_count(value))
    else:
        text = compact_count(value)
    return F.when(value.isNull() | F.isnan(value), F.lit("s/d")).otherwise(text)


def shorten(label: Column, width: int = 38) -> Column:
    """The label, or its first ``width`` characters plus '...' when it is longer."""
    return F.when(F.length(label) > width, F.concat(F.substring(label, 1, width), F.lit("..."))).otherwise(label)
