"""Column layout of the survey, the breakdowns of the cube and the names of its measures."""

from __future__ import annotations

from pyspark.sql import types as T

# Survey columns kept from each yearly person file, with their declared types.
# Place and occupation codes are text because their leading zeros matter.
ID_COLUMNS = ["DIRECTORIO", "SECUENCIA_P", "ORDEN", "HOGAR", "PER"]
TEXT_COLUMNS = ["DPTO", "AREA", "OFICIO_C8"]
DOUBLE_COLUMNS = ["P6500", "FEX_C18"]

# Survey columns in published order; "year" is the tag of the yearly file.
WAVE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("DIRECTORIO", T.LongType()),
    ("SECUENCIA_P", T.LongType()),
    ("ORDEN", T.LongType()),
    ("HOGAR", T.LongType()),
    ("PER", T.LongType()),
    ("year", T.IntegerType()),
    ("MES", T.IntegerType()),
    ("DPTO", T.StringType()),
    ("AREA", T.StringType()),
    ("CLASE", T.IntegerType()),
    ("P3271", T.IntegerType()),
    ("P6040", T.IntegerType()),
    ("P6070", T.IntegerType()),
    ("P3042", T.IntegerType()),
    ("PT", T.IntegerType()),
    ("PET", T.IntegerType()),
    ("FT", T.IntegerType()),
    ("FFT", T.IntegerType()),
    ("OCI", T.IntegerType()),
    ("DSI", T.IntegerType()),
    ("P6240", T.IntegerType()),
    ("P6430", T.IntegerType()),
    ("RAMA2D_R4", T.IntegerType()),
    ("RAMA4D_R4", T.IntegerType()),
    ("OFICIO_C8", T.StringType()),
    ("P6090", T.IntegerType()),
    ("P6100", T.IntegerType()),
    ("P6110", T.IntegerType()),
    ("P6450", T.IntegerType()),
    ("P6920", T.IntegerType()),
    ("P6930", T.IntegerType()),
    ("P6940", T.IntegerType()),
    ("P3045S1", T.IntegerType()),
    ("P3046", T.IntegerType()),
    ("P3069", T.IntegerType()),
    ("P6765", T.IntegerType()),
    ("P3065", T.IntegerType()),
    ("P3066", T.IntegerType()),
    ("P3067", T.IntegerType()),
    ("P3067S1", T.IntegerType()),
    ("P3067S2", T.IntegerType()),
    ("P6775", T.IntegerType()),
    ("P3068", T.IntegerType()),
    ("P6500", T.DoubleType()),
    ("FEX_C18", T.DoubleType()),
]
WAVE_COLUMN_NAMES = [name for name, _ in WAVE_COLUMNS]
SOURCE_COLUMN_NAMES = [name for name in WAVE_COLUMN_NAMES if name != "year"]
DEFAULT_YEARS = [2022, 2023, 2024, 2025]

# What tells people apart; rows equal in these are copies of one person.
PERSON_KEY = ["DIRECTORIO", "SECUENCIA_P", "ORDEN"]

# Column roles.
WEIGHT = "FEX_C18"
AGE = "P6040"
INCOME = "P6500"
MONTH = "MES"
YEAR = "year"
WORKING_AGE_FROM = 15

# The twenty answers the full formal-employment rule reads.
FORMALITY_INPUTS = [
    "P6430", "RAMA2D_R4", "OFICIO_C8", "P6100", "P6110", "P6450", "P6920", "P6930",
    "P6940", "P3045S1", "P3046", "P3069", "P6765", "P3065", "P3066", "P3067",
    "P3067S1", "P3067S2", "P6775", "P3068",
]

# Coded survey columns that receive a text label by default.
LABELLED_VARIABLES = ["DPTO", "AREA", "RAMA2D_R4", "P6430", "P3271", "CLASE", "P6070", "P3042"]

# Label columns of the cube, in stored order.
LABEL_COLUMNS = [
    "DPTO_label", "AREA_label", "grupo_edad", "grupo_edad_brecha", "RAMA2D_R4_label",
    "P6430_label", "P3271_label", "CLASE_label", "P6070_label", "P3042_label",
]

# The cube's measures, in stored order.
MEASURES = [
    "population", "labour_force", "inactive", "working_age", "employed", "unemployed",
    "informal", "unemployment_rate", "employment_rate", "participation_rate",
    "informality_rate", "median_income",
]
RATE_MEASURES = ["unemployment_rate", "employment_rate", "participation_rate", "informality_rate"]

CUBE_KEY = ["year", "month", "dimension", *LABEL_COLUMNS]
CUBE_COLUMNS = [*CUBE_KEY, *MEASURES]


def _breakdowns() -> list[tuple[str, tuple[str, ...]]]:
    single = [
        ("nacional", ()),
        ("departamento", ("DPTO_label",)),
        ("ciudad", ("AREA_label",)),
        ("edad", ("grupo_edad",)),
        ("sector", ("RAMA2D_R4_label",)),
        ("posicion_ocupacional", ("P6430_label",)),
    ]
    # These demographic breakdowns also exist crossed with department and with city.
    crossed = [
        ("sexo", ("P3271_label",)),
        ("sexo_edad", ("P3271_label", "grupo_edad")),
        ("edad_brecha", ("grupo_edad_brecha",)),
        ("clase", ("CLASE_label",)),
        ("estado_civil", ("P6070_label",)),
        ("educacion", ("P3042_label",)),
    ]
    out = list(single) + list(crossed)
    out += [(f"dpto_{name}", ("DPTO_label", *cols)) for name, cols in crossed]
    out += [(f"ciudad_{name}", ("AREA_label", *cols)) for name, cols in crossed]
    return out


# Breakdown name -> its grouping label columns (each also grouped by year and month).
BREAKDOWNS: dict[str, tuple[str, ...]] = dict(_breakdowns())
CROSSABLE_BREAKDOWNS = ["sexo", "sexo_edad", "edad_brecha", "clase", "estado_civil", "educacion"]

# The place column each geographic level filters on.
PLACE_COLUMN = {"departamento": "DPTO_label", "dpto": "DPTO_label", "ciudad": "AREA_label"}


def cube_schema() -> T.StructType:
    """Schema of the stored cube."""
    fields = [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("dimension", T.StringType()),
    ]
    fields += [T.StructField(c, T.StringType()) for c in LABEL_COLUMNS]
    fields += [T.StructField(m, T.DoubleType()) for m in MEASURES]
    return T.StructType(fields)
