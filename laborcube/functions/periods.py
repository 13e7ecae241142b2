"""Month keys: first-day dates and Spanish month abbreviations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month abbreviations, January to December.
MONTH_ABBREVIATIONS = ["Ene", "Feb", "Mar", "Abr", "May", "Jun", "Jul", "Ago", "Sep", "Oct", "Nov", "Dic"]


def period(year: Column | str = "year", month: Column | str = "month") -> Column:
    """First day of (year, month); null when either is null or the month is not 1-12."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return F.when(y.isNotNull() & m.between(1, 12), F.make_date(y, m, F.lit(1)))


def month_abbreviation(month: Column | str = "month") -> Column:
    """'Ene' ... 'Dic' for months 1-12, null otherwise."""
    m = F.col(month) if isinstance(month, str) else month
    names = F.array(*[F.lit(x) for x in MONTH_ABBREVIATIONS])
    return F.when(m.between(1, 12), F.element_at(names, m))


def month_from_abbreviation(abbr: Column | str) -> Column:
    """Month number of an abbreviation (exact text), null when it is not one."""
    a = F.col(abbr) if isinstance(abbr, str) else abbr
    names = F.array(*[F.lit(x) for x in MONTH_ABBREVIATIONS])
    pos = F.array_position(names, a).cast("int")
    return F.when(pos > 0, pos)
