"""Reference SQL (DuckDB dialect) stating what queries return, used to test the Spark jobs.

The SQL reads the tables as views named after them (``survey_persons``,
``codebook_entries``, ...). It is written the plain way on purpose: one ``GROUP BY`` per
breakdown stacked with ``UNION ALL``, and a running-sum window per group for medians,
so that it checks the Spark design (grouping sets, bucketed medians) by another route.
Weights in medians are whole micro-units, as in the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

from laborcube.functions.recodes import EDUCATION_RANGES, SECTOR_RANGES
from laborcube.schema import BREAKDOWNS, LABEL_COLUMNS, SOURCE_COLUMN_NAMES

_WS = r"[\s\x{0B}\x{85}\p{Z}]"


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _pad(col: str) -> str:
    return f"CASE WHEN length({col}) < 2 THEN lpad({col}, 2, '0') ELSE {col} END AS {col}"


_WAVE_SELECT = ", ".join(
    _pad(c) if c in ("DPTO", "AREA") else c for c in SOURCE_COLUMN_NAMES)

PERSONS_CTE = f"""persons AS (
  SELECT {_WAVE_SELECT}, CAST(wave_year AS INTEGER) AS year
  FROM survey_persons WHERE wave_year IN (2022, 2023, 2024, 2025))"""

CODEBOOK_CTES = f"""cb_trim AS (
  SELECT row_order,
         upper({_trim('nombre_variable')}) AS nombre_variable,
         {_trim('etiqueta_variable')} AS etiqueta_variable,
         {_trim('descripcion')} AS descripcion,
         {_trim('pregunta_literal')} AS pregunta_literal,
         {_trim('tipo_variable')} AS tipo_variable,
         coalesce({_trim('codigo_categoria')}, '') AS codigo_categoria,
         {_trim('categoria')} AS categoria
  FROM codebook_entries),
cb_named AS (SELECT * FROM cb_trim WHERE nombre_variable IS NOT NULL AND nombre_variable <> ''),
cb_distinct AS (
  SELECT min(row_order) AS row_order, nombre_variable, etiqueta_variable, descripcion, pregunta_literal,
         tipo_variable, codigo_categoria, categoria
  FROM cb_named
  GROUP BY ALL),
cb_clean AS (
  SELECT * FROM cb_distinct WHERE codigo_categoria = ''
  UNION ALL
  SELECT * FROM cb_distinct d WHERE codigo_categoria <> '' AND row_order = (
    SELECT min(row_order) FROM cb_distinct e
    WHERE e.nombre_variable = d.nombre_variable AND e.codigo_categoria = d.codigo_categoria))"""


def _ranges_case(col: str, ranges) -> str:
    parts = " ".join(f"WHEN {col} BETWEEN {lo} AND {hi} THEN '{label}'" for lo, hi, label in ranges)
    return f"CASE {parts} END"


MAPPINGS_CTES = f"""supplement AS (
  SELECT 'P3271' AS variable, '1' AS code, 'Hombre' AS label UNION ALL
  SELECT 'P3271', '2', 'Mujer' UNION ALL
  SELECT 'CLASE', '1', 'Urbana' UNION ALL
  SELECT 'CLASE', '2', 'Rural' UNION ALL
  SELECT 'P3042', CAST(i AS VARCHAR), {_ranges_case('i', EDUCATION_RANGES)} FROM range(0, 100) t(i)
    WHERE {_ranges_case('i', EDUCATION_RANGES)} IS NOT NULL UNION ALL
  SELECT 'RAMA2D_R4', CAST(i AS VARCHAR), {_ranges_case('i', SECTOR_RANGES)} FROM range(0, 100) t(i)
    WHERE {_ranges_case('i', SECTOR_RANGES)} IS NOT NULL),
cb_pairs AS (
  SELECT nombre_variable AS variable, codigo_categoria AS code, categoria AS label, 'codebook' AS source
  FROM cb_clean WHERE codigo_categoria <> ''),
mappings AS (
  SELECT * FROM cb_pairs
  UNION ALL
  SELECT s.variable, s.code, s.label, 'supplement' FROM supplement s
  WHERE NOT EXISTS (SELECT 1 FROM cb_pairs c WHERE c.variable = s.variable AND c.code = s.code))"""

_SKILLED = "(CASE WHEN coalesce(TRY_CAST(substr(OFICIO_C8, 1, 2) AS INTEGER), 0) <= 20 THEN 1 ELSE 0 END)"
_SIZE = "(CASE WHEN P3069 >= 4 THEN 1 WHEN P3069 <= 3 THEN 0 END)"
_PROXY = f"(CASE WHEN P6430 = 5 THEN {_SIZE} WHEN P6430 = 4 THEN {_SKILLED} END)"
_SELF = "P6430 IN (4, 5)"
_BIZ = f"{_SELF} AND P6765 = 7"
FORMAL_SECTOR_SQL = f"""(CASE
  WHEN CAST(RAMA2D_R4 AS VARCHAR) IN ('84', '99') THEN 1
  WHEN P6430 IN (6, 8) THEN 0
  WHEN P6430 = 2 THEN 1
  WHEN P6430 IN (1, 7) AND P3045S1 = 1 THEN 1
  WHEN P6430 IN (1, 7) AND P3045S1 IN (2, 9) AND P3046 = 1 THEN 1
  WHEN P6430 IN (1, 7) AND P3045S1 IN (2, 9) AND P3046 = 2 THEN 0
  WHEN P6430 IN (1, 7) AND P3045S1 IN (2, 9) AND P3046 = 9 AND {_SIZE} IS NOT NULL THEN {_SIZE}
  WHEN {_SELF} AND P6765 IN (1, 2, 3, 4, 5, 6, 8) AND P3065 = 1 THEN 1
  WHEN {_SELF} AND P6765 IN (1, 2, 3, 4, 5, 6, 8) AND P3065 IN (2, 9) AND P3066 = 1 THEN 1
  WHEN {_SELF} AND P6765 IN (1, 2, 3, 4, 5, 6, 8) AND P3065 IN (2, 9) AND P3066 = 2 THEN 0
  WHEN {_SELF} AND P6765 IN (1, 2, 3, 4, 5, 6, 8) AND P3065 IN (2, 9) AND P3066 = 9
       AND {_PROXY} IS NOT NULL THEN {_PROXY}
  WHEN {_BIZ} AND P3067 = 1 AND P3067S1 = 1 AND P3067S2 >= year - 1 THEN 1
  WHEN {_BIZ} AND P3067 = 1 AND P3067S1 = 1 THEN 0
  WHEN {_BIZ} AND P3067 = 2 AND P6775 = 1 AND P3068 = 1 THEN 1
  WHEN {_BIZ} AND P3067 = 2 AND P6775 = 1 AND P3068 IN (2, 3, 9) THEN 0
  WHEN {_BIZ} AND P3067 = 1 AND P3067S1 = 2 AND P6775 = 1 THEN 1
  WHEN {_BIZ} AND P3067 = 1 AND P3067S1 = 2 AND P6775 = 2 THEN 0
  WHEN {_BIZ} AND P3067 = 1 AND P3067S1 = 2 AND P6775 = 3 THEN {_SKILLED}
  WHEN {_BIZ} AND P3067 = 1 AND P3067S1 = 2 AND P6775 = 9 AND {_PROXY} IS NOT NULL THEN {_PROXY}
  WHEN {_BIZ} AND P3067 = 2 AND P6775 = 2 THEN 0
  WHEN {_BIZ} AND P3067 = 2 AND P6775 = 3 THEN {_SKILLED}
  WHEN {_BIZ} AND P3067 = 2 AND P6775 = 9 AND {_PROXY} IS NOT NULL THEN {_PROXY}
END)"""

HEALTH_SQL = """(CASE WHEN P6430 IN (1, 3, 7) AND ((P6100 IN (1, 2) AND P6110 IN (1, 2, 4))
  OR (P6450 = 2 AND (P6100 = 9 OR P6110 = 9))) THEN 1 ELSE 0 END)"""
PENSION_SQL = """(CASE WHEN P6430 IN (1, 3, 7) AND (P6920 = 3
  OR (P6920 = 1 AND P6930 IN (1, 2, 3) AND P6940 IN (1, 3))) THEN 1 ELSE 0 END)"""
FORMAL_EMPLOYMENT_SQL = f"""(CASE WHEN P6430 = 2 THEN 1
  WHEN P6430 IN (4, 5) THEN {FORMAL_SECTOR_SQL}
  WHEN P6430 IN (1, 3, 7) THEN CASE WHEN ({HEALTH_SQL} = 1 AND {PENSION_SQL} = 1)
    OR CAST(RAMA2D_R4 AS VARCHAR) IN ('84', '99') THEN 1 ELSE 0 END
  ELSE 0 END)"""

_AGE_BAND = ("CASE WHEN P6040 >= 65 THEN '65+' WHEN P6040 >= 15 THEN "
             "CAST(15 + 5 * ((P6040 - 15) // 5) AS VARCHAR) || '-' || CAST(19 + 5 * ((P6040 - 15) // 5) AS VARCHAR) END")
_YOUTH_BAND = "CASE WHEN P6040 >= 29 THEN '29+' WHEN P6040 >= 15 THEN '15-28' END"

_LABEL_VARS = ["DPTO", "AREA", "RAMA2D_R4", "P6430", "P3271", "CLASE", "P6070", "P3042"]
_LABEL_JOINS = "\n".join(
    f"  LEFT JOIN mappings m_{v} ON m_{v}.variable = '{v}' AND m_{v}.code = CAST(p.{v} AS VARCHAR)"
    for v in _LABEL_VARS)
LABELLED_CTE = f"""labelled AS (
  SELECT p.*, {', '.join(f'm_{v}.label AS {v}_label' for v in _LABEL_VARS)},
         {_AGE_BAND.replace('P6040', 'p.P6040')} AS grupo_edad,
         {_YOUTH_BAND.replace('P6040', 'p.P6040')} AS grupo_edad_brecha,
         {FORMAL_EMPLOYMENT_SQL} AS formal_employment,
         {FORMAL_SECTOR_SQL} AS formal_sector
  FROM persons p
{_LABEL_JOINS})"""

_MEASURE_SUMS = """sum(FEX_C18) AS population,
    sum(coalesce(FT, 0) * FEX_C18) AS labour_force,
    sum(coalesce(FFT, 0) * FEX_C18) AS inactive,
    sum(CASE WHEN P6040 >= 15 THEN FEX_C18 END) AS working_age,
    sum(CASE WHEN P6040 >= 15 THEN coalesce(OCI, 0) * FEX_C18 END) AS employed,
    sum(CASE WHEN P6040 >= 15 THEN coalesce(DSI, 0) * FEX_C18 END) AS unemployed,
    sum(CASE WHEN P6040 >= 15 THEN CASE WHEN OCI = 1 AND formal_employment = 0 THEN FEX_C18 ELSE 0 END END)
      AS informal"""

_RATES = """CASE WHEN employed + unemployed <> 0 THEN 100 * unemployed / (employed + unemployed) END AS unemployment_rate,
    CASE WHEN working_age <> 0 THEN 100 * employed / working_age END AS employment_rate,
    CASE WHEN working_age <> 0 THEN 100 * (employed + unemployed) / working_age END AS participation_rate,
    CASE WHEN employed <> 0 THEN 100 * informal / employed END AS informality_rate"""


def _expanded_cte() -> str:
    parts = []
    for name, cols in BREAKDOWNS.items():
        labels = ", ".join(c if c in cols else f"CAST(NULL AS VARCHAR) AS {c}" for c in LABEL_COLUMNS)
        where = " AND ".join(f"{c} IS NOT NULL" for c in cols) or "TRUE"
        parts.append(f"  SELECT '{name}' AS dimension, year, MES AS month, {labels}, P6040, FEX_C18, FT, FFT, OCI, DSI,"
                     f" P6500, formal_employment FROM labelled WHERE {where}")
    return "expanded AS (\n" + "\n  UNION ALL\n".join(parts) + ")"


_KEYS = ", ".join(["dimension", "year", "month", *LABEL_COLUMNS])
_ON = " AND ".join(f"t.{k} IS NOT DISTINCT FROM m.{k}" for k in ["dimension", "year", "month", *LABEL_COLUMNS])

CUBE_CTES = f"""{_expanded_cte()},
totals AS (SELECT {_KEYS}, {_MEASURE_SUMS} FROM expanded GROUP BY {_KEYS}),
vw AS (
  SELECT {_KEYS}, P6500 AS v, sum(CAST(round(FEX_C18 * 1000000) AS BIGINT)) AS wv
  FROM expanded
  WHERE OCI = 1 AND isfinite(P6500) AND isfinite(FEX_C18) AND FEX_C18 > 0
  GROUP BY {_KEYS}, P6500),
ranked AS (
  SELECT *, sum(wv) OVER (PARTITION BY {_KEYS} ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(wv) OVER (PARTITION BY {_KEYS}) AS tot
  FROM vw),
medians AS (SELECT {_KEYS}, min(v) AS median_income FROM ranked WHERE 2 * cum >= tot GROUP BY {_KEYS}),
cube AS (
  SELECT t.*, {_RATES}, m.median_income
  FROM totals t LEFT JOIN medians m ON {_ON})"""

CUBE_COLUMNS_SQL = ", ".join([
    "CAST(year AS INTEGER) AS year", "CAST(month AS INTEGER) AS month", "dimension", *LABEL_COLUMNS,
    "population", "labour_force", "inactive", "working_age", "employed", "unemployed", "informal",
    "unemployment_rate", "employment_rate", "participation_rate", "informality_rate", "median_income"])

# Everything a cube-based query needs: the persons, the codebook, labels and the cube.
CUBE_PREAMBLE = f"WITH {PERSONS_CTE},\n{CODEBOOK_CTES},\n{MAPPINGS_CTES},\n{LABELLED_CTE},\n{CUBE_CTES}"
PERSONS_PREAMBLE = f"WITH {PERSONS_CTE}"
LABELLED_PREAMBLE = f"WITH {PERSONS_CTE},\n{CODEBOOK_CTES},\n{MAPPINGS_CTES},\n{LABELLED_CTE}"
CODEBOOK_PREAMBLE = f"WITH {CODEBOOK_CTES}"
MAPPINGS_PREAMBLE = f"WITH {CODEBOOK_CTES},\n{MAPPINGS_CTES}"

_PREAMBLES = {
    "cube": CUBE_PREAMBLE, "persons": PERSONS_PREAMBLE, "labelled": LABELLED_PREAMBLE,
    "codebook": CODEBOOK_PREAMBLE, "mappings": MAPPINGS_PREAMBLE, "none": "",
}


def oracle_queries() -> dict[str, str]:
    """Query name -> complete reference SQL.

    Each ``reference_sql/<query>.sql`` file starts with a ``-- uses: <preamble>`` line
    naming the shared common table expressions it builds on.
    """
    folder = resources.files("laborcube.plans") / "reference_sql"
    out = {}
    for p in sorted(folder.iterdir(), key=lambda x: x.name):
        if not p.name.endswith(".sql"):
            continue
        text = p.read_text(encoding="utf-8")
        first, _, body = text.partition("\n")
        uses = first.removeprefix("-- uses:").strip() if first.startswith("-- uses:") else "none"
        preamble = _PREAMBLES[uses]
        body = body if first.startswith("-- uses:") else text
        if preamble and body.lstrip().upper().startswith("WITH "):
            body = ",\n" + body.lstrip()[5:]
        out[p.name.removesuffix(".sql")] = f"{preamble}\n{body}" if preamble else body
    return out
