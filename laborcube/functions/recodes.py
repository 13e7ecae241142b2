"""Recode expressions: age bands, broad sectors, education levels and fixed labels.

Every recode is a built-in ``CASE`` expression over a column, so it runs inside
whole-stage code generation next to the scan that feeds it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Five-year working-age bands, inclusive bounds; the last band is open-ended.
AGE_BANDS: list[tuple[str, int, int | None]] = [
    ("15-19", 15, 19),
    ("20-24", 20, 24),
    ("25-29", 25, 29),
    ("30-34", 30, 34),
    ("35-39", 35, 39),
    ("40-44", 40, 44),
    ("45-49", 45, 49),
    ("50-54", 50, 54),
    ("55-59", 55, 59),
    ("60-64", 60, 64),
    ("65+", 65, None),
]
AGE_BAND_NAMES = [name for name, _, _ in AGE_BANDS]

# Youth against older working-age people.
YOUTH_BANDS: list[tuple[str, int, int | None]] = [
    ("15-28", 15, 28),
    ("29+", 29, None),
]

# Industry divisions grouped into broad sectors: (first code, last code, sector), inclusive.
SECTOR_RANGES: list[tuple[int, int, str]] = [
    (0, 0, "No clasificado"),
    (1, 3, "Agro, caza, pesca"),
    (5, 9, "Electricidad, gas, agua, desechos"),
    (35, 39, "Electricidad, gas, agua, desechos"),
    (10, 33, "Industria manufacturera"),
    (41, 43, "Construccion"),
    (45, 47, "Comercio y reparacion vehiculos"),
    (49, 53, "Transporte y almacenamiento"),
    (55, 56, "Alojamiento y comida"),
    (58, 63, "Informacion y comunicaciones"),
    (64, 66, "Financieras y seguros"),
    (68, 68, "Inmobiliarias"),
    (69, 82, "Profesionales, cientificas y tecnicas"),
    (84, 88, "Administracion publica, educacion, salud"),
    (90, 99, "Artes, recreacion y otros servicios"),
]

# Education codes grouped into six levels: (first code, last code, level), inclusive.
EDUCATION_RANGES: list[tuple[int, int, str]] = [
    (1, 1, "Sin nivel"),
    (2, 3, "Primaria"),
    (4, 4, "Secundaria"),
    (5, 6, "Media"),
    (7, 13, "Superior"),
    (99, 99, "No sabe"),
]

# Fixed labels for sex and for urban or rural zone.
SEX_LABELS: dict[int, str] = {1: "Hombre", 2: "Mujer"}
ZONE_LABELS: dict[int, str] = {1: "Urbana", 2: "Rural"}


def band(value: Column, bands: list[tuple[str, int, int | None]]) -> Column:
    """Label of the inclusive band holding ``value``; null outside every band or for null."""
    expr = None
    for name, low, high in bands:
        cond = value >= low if high is None else value.between(low, high)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def age_band(age: Column | str = "P6040") -> Column:
    """Five-year band ('15-19' ... '60-64', '65+'); null under 15 or for a null age."""
    return band(F.col(age) if isinstance(age, str) else age, AGE_BANDS)


def youth_band(age: Column | str = "P6040") -> Column:
    """'15-28' or '29+'; null under 15 or for a null age."""
    return band(F.col(age) if isinstance(age, str) else age, YOUTH_BANDS)


def range_label(code: Column, ranges: list[tuple[int, int, str]]) -> Column:
    """Label of the first inclusive code range holding ``code``; null otherwise."""
    expr = None
    for low, high, label in ranges:
        cond = code.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def sector(code: Column | str = "RAMA2D_R4") -> Column:
    """Broad sector of an industry division; null for unlisted divisions and null."""
    return range_label(F.col(code) if isinstance(code, str) else code, SECTOR_RANGES)


def education_level(code: Column | str = "P3042") -> Column:
    """Six-level education group; null for unlisted codes and null."""
    return range_label(F.col(code) if isinstance(code, str) else code, EDUCATION_RANGES)


def fixed_label(code: Column | str, labels: dict[int, str]) -> Column:
    """Label of an integer code from a fixed table; null for unlisted codes and null."""
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for value, label in labels.items():
        expr = F.when(c == value, F.lit(label)) if expr is None else expr.when(c == value, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def supplementary_pairs() -> list[tuple[str, str, str]]:
    """(variable, code, label) pairs that fill gaps in a codebook's label mappings.

    Codes are unpadded decimal text, the form an integer code takes as text.
    """
    pairs: list[tuple[str, str, str]] = []
    pairs += [("P3271", str(code), label) for code, label in SEX_LABELS.items()]
    pairs += [("CLASE", str(code), label) for code, label in ZONE_LABELS.items()]
    for low, high, label in EDUCATION_RANGES:
        pairs += [("P3042", str(code), label) for code in range(low, high + 1)]
    for low, high, label in SECTOR_RANGES:
        pairs += [("RAMA2D_R4", str(code), label) for code in range(low, high + 1)]
    return pairs
