"""Codebook (variable dictionary) cleaning, label mappings, metadata and coverage.

The dictionary sheet's line number travels as ``row_order``: Spark tables have no row
order, so every "first row wins" rule is an aggregate or window over ``row_order``,
which gives the same answer under any partitioning.
"""

from __future__ import annotations

import logging
import warnings
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laborcube.functions.recodes import supplementary_pairs
from laborcube.functions.text import trim_all

log = logging.getLogger(__name__)

TEXT_COLUMNS = [
    "nombre_variable", "etiqueta_variable", "descripcion", "pregunta_literal",
    "tipo_variable", "codigo_categoria", "categoria",
]
METADATA_COLUMNS = ["etiqueta_variable", "descripcion", "pregunta_literal", "tipo_variable"]


def trimmed_codebook(raw: DataFrame) -> DataFrame:
    """Trim every text cell, drop rows without a variable name, upper-case names.

    A null answer code becomes the empty code; other nulls stay null.
    """
    cols = [F.col("row_order").cast("bigint").alias("row_order")]
    for c in TEXT_COLUMNS:
        cell = trim_all(F.col(c).cast("string"))
        if c == "nombre_variable":
            cell = F.upper(cell)
        elif c == "codigo_categoria":
            cell = F.coalesce(cell, F.lit(""))
        cols.append(cell.alias(c))
    out = raw.select(*cols)
    return out.where(F.col("nombre_variable").isNotNull() & (F.col("nombre_variable") != ""))


def distinct_codebook_rows(trimmed: DataFrame) -> DataFrame:
    """Remove rows equal to another in all seven text columns, keeping the smallest row_order."""
    return trimmed.groupBy(*TEXT_COLUMNS).agg(F.min("row_order").alias("row_order")) \
        .select("row_order", *TEXT_COLUMNS)


def first_code_wins(distinct_rows: DataFrame) -> DataFrame:
    """Keep the earliest row per (variable, non-empty code); rows with an empty code all stay."""
    coded = distinct_rows.where(F.col("codigo_categoria") != "")
    first = (coded.groupBy("nombre_variable", "codigo_categoria")
             .agg(F.min_by(F.struct(*[F.col(c) for c in ["row_order", *TEXT_COLUMNS]]), F.col("row_order")).alias("r"))
             .select("r.*"))
    blank = distinct_rows.where(F.col("codigo_categoria") == "")
    return first.unionByName(blank).select("row_order", *TEXT_COLUMNS)


def clean_codebook(raw: DataFrame) -> DataFrame:
    """The clean dictionary: trimmed, exact repeats removed, first row per coded answer."""
    return first_code_wins(distinct_codebook_rows(trimmed_codebook(raw)))


def codebook_conflicts(raw: DataFrame, warn: bool = True) -> DataFrame:
    """(variable, code) pairs given more than once after removing exact repeats.

    ``n_rows`` rows carry the pair, ``n_labels`` distinct non-null labels among them, and
    ``first_label`` is the label of the earliest row. Equal labels still count as a conflict.
    """
    rows = distinct_codebook_rows(trimmed_codebook(raw)).where(F.col("codigo_categoria") != "")
    out = (rows.groupBy("nombre_variable", "codigo_categoria")
           .agg(F.count(F.lit(1)).alias("n_rows"),
                F.count_distinct("categoria").alias("n_labels"),
                F.min_by("categoria", "row_order").alias("first_label"))
           .where(F.col("n_rows") >= 2))
    if warn:
        n = out.count()
        if n:
            msg = f"codebook has {n} conflicting (variable, code) pairs; the earliest row wins"
            log.warning(msg)
            warnings.warn(msg, stacklevel=2)
    return out


def supplementary_labels(spark: SparkSession) -> DataFrame:
    """The fixed supplementary (variable, code, label) pairs as a small DataFrame."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ("variable", "code", "label")])
    return spark.createDataFrame(supplementary_pairs(), schema)


def label_mappings(clean: DataFrame, supplement: DataFrame | None = None) -> DataFrame:
    """One (variable, code, label, source) row per coded answer.

    Codebook pairs come first; supplementary pairs fill only the pairs it lacks.
    """
    spark = clean.sparkSession
    supplement = supplementary_labels(spark) if supplement is None else supplement
    base = (clean.where(F.col("codigo_categoria") != "")
            .select(F.col("nombre_variable").alias("variable"), F.col("codigo_categoria").alias("code"),
                    F.col("categoria").alias("label"), F.lit("codebook").alias("source")))
    extra = (supplement.join(base.select("variable", "code"), ["variable", "code"], "left_anti")
             .select("variable", "code", "label", F.lit("supplement").alias("source")))
    return base.unionByName(extra)


def mappings_by_variable(mappings: DataFrame) -> DataFrame:
    """One row per variable with its code-to-label map (for JSON export)."""
    return (mappings.groupBy("variable")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("code", "label")))).alias("labels")))


def variable_metadata(clean: DataFrame, variables: Iterable[str] | None = None) -> DataFrame:
    """One row per variable, its metadata from its earliest row (coded or not)."""
    out = (clean.groupBy("nombre_variable")
           .agg(F.min_by(F.struct(*METADATA_COLUMNS), F.col("row_order")).alias("m"))
           .select("nombre_variable", *[F.col(f"m.{c}").alias(c) for c in METADATA_COLUMNS]))
    if variables is not None:
        out = out.where(F.col("nombre_variable").isin(list(variables)))
    return out


def codebook_stats(clean: DataFrame) -> DataFrame:
    """Rows, distinct variables and distinct variables with at least one coded answer."""
    return clean.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("nombre_variable").alias("n_variables"),
        F.count_distinct(F.when(F.col("codigo_categoria") != "", F.col("nombre_variable"))).alias("n_coded_variables"),
    )


def codebook_coverage(data_columns: list[str], mappings: DataFrame, clean: DataFrame,
                      max_listed: int = 50) -> DataFrame:
    """How many data columns have a label mapping, and dictionary variables the data lacks.

    ``unmapped`` lists the unmapped data columns in ascending order, at most ``max_listed``.
    """
    spark = clean.sparkSession
    cols = spark.createDataFrame([(c,) for c in data_columns], "name string")
    mapped_vars = mappings.select(F.col("variable").alias("name")).distinct()
    mapped = cols.join(mapped_vars, "name", "left_semi")
    unmapped = cols.join(mapped_vars, "name", "left_anti")
    dict_only = (clean.select(F.col("nombre_variable").alias("name")).distinct()
                 .join(cols, "name", "left_anti"))
    n_columns = len(data_columns)
    kind = F.col("kind")
    tagged = (mapped.withColumn("kind", F.lit("mapped"))
              .unionByName(unmapped.withColumn("kind", F.lit("unmapped")))
              .unionByName(dict_only.withColumn("kind", F.lit("dictionary_only"))))
    row = tagged.agg(
        F.count_if(kind == "mapped").alias("n_mapped"),
        F.count_if(kind == "unmapped").alias("n_unmapped"),
        F.count_if(kind == "dictionary_only").alias("n_dictionary_only"),
        F.slice(F.sort_array(F.collect_list(F.when(kind == "unmapped", F.col("name")))), 1, max_listed)
        .alias("unmapped"),
    )
    coverage = F.lit(0.0) if n_columns == 0 else F.col("n_mapped") / F.lit(float(n_columns))
    return row.select(
        F.lit(n_columns).cast("bigint").alias("n_columns"),
        F.col("n_mapped").cast("bigint").alias("n_mapped"),
        F.col("n_unmapped").cast("bigint").alias("n_unmapped"),
        F.col("n_dictionary_only").cast("bigint").alias("n_dictionary_only"),
        coverage.cast("double").alias("coverage"),
        F.coalesce(F.col("unmapped"), F.array().cast("array<string>")).alias("unmapped"),
    )


def coverage_report(coverage_row: dict) -> str:
    """Markdown text of a coverage row."""
    lines = [
        "# Codebook coverage",
        "",
        f"- Data columns: {coverage_row['n_columns']}",
        f"- With a label mapping: {coverage_row['n_mapped']} ({100 * coverage_row['coverage']:.1f}%)",
        f"- Without a label mapping: {coverage_row['n_unmapped']}",
        f"- Dictionary variables not in the data: {coverage_row['n_dictionary_only']}",
        "",
        "## Data columns without a mapping (first 50, ascending)",
        "",
    ]
    lines += [f"- {name}" for name in coverage_row["unmapped"]]
    return "\n".join(lines) + "\n"
