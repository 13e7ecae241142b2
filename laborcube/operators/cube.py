"""The monthly indicator cube over many breakdowns, in a fixed number of scans.

People are labelled once and stored with the terms that the cube sums. Their totals are summed by a few
joint sets of labels, from which all breakdowns follow. Incomes are stored by month and range, and their
weight per range is summed for each breakdown; the range that holds a group's median is then read again
for its single incomes. So the person table is scanned once, whatever the number of breakdowns.

People whose own label is null are left out of that breakdown only, so a person without a city still
counts in the national total.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborcube.functions.recodes import age_band, youth_band
from laborcube.operators.joins import null_safe_join
from laborcube.operators.measures import adult, flag, rate_columns, time_keys, with_formality
from laborcube.operators.median import income_range, middle_ranges, rank_values, valid_pair
from laborcube.session import fresh_path, work_dir
from laborcube.schema import AGE, BREAKDOWNS, CUBE_COLUMNS, INCOME, LABEL_COLUMNS, MEASURES, PLACE_COLUMN, WEIGHT, YEAR

log = logging.getLogger(__name__)


# Per-person measure terms summed by the cube, and the totals they become.
MEASURE_TERMS = ["__pop", "__lf", "__inact", "__wa", "__emp", "__unemp", "__inf"]
TOTAL_NAMES = ["population", "labour_force", "inactive", "working_age", "employed", "unemployed", "informal"]


def measure_terms(df: DataFrame) -> list:
    """Each person's contribution to the seven weighted totals (null where not counted).

    The working-age terms are null below age 15, so a group without anyone aged 15 or over
    keeps null working-age totals, as in the direct aggregate.
    """
    w = F.col(WEIGHT)
    a = adult(AGE)
    informal = (F.col("OCI") == 1) & (F.col("formal_employment") == 0) if "OCI" in df.columns else F.lit(False)
    return [
        w.alias("__pop"),
        (flag(df, "FT") * w).alias("__lf"),
        (flag(df, "FFT") * w).alias("__inact"),
        F.when(a, w).alias("__wa"),
        F.when(a, flag(df, "OCI") * w).alias("__emp"),
        F.when(a, flag(df, "DSI") * w).alias("__unemp"),
        F.when(a, F.when(informal, w).otherwise(F.lit(0.0))).alias("__inf"),
    ]


def income_counts(df: DataFrame):
    """Employed people whose income and weight are valid for the median."""
    if "OCI" not in df.columns or INCOME not in df.columns:
        return F.lit(False)
    return (F.col("OCI") == 1) & valid_pair(F.col(INCOME), F.col(WEIGHT))


def add_bands(persons: DataFrame) -> DataFrame:
    """Add the five-year and the youth age bands."""
    return persons.withColumn("grupo_edad", age_band(AGE)).withColumn("grupo_edad_brecha", youth_band(AGE))


def usable_breakdowns(df: DataFrame, breakdowns: Mapping[str, Sequence[str]]) -> dict[str, tuple[str, ...]]:
    """The breakdowns whose grouping columns all exist; the others are skipped with a notice."""
    out = {}
    for name, cols in breakdowns.items():
        missing = [c for c in cols if c not in df.columns]
        if missing:
            log.warning("breakdown %s skipped: missing %s", name, ", ".join(missing))
            continue
        out[name] = tuple(cols)
    return out


def joint_sets(breakdowns: Mapping[str, Sequence[str]]) -> dict[tuple[str, ...], dict[str, tuple[str, ...]]]:
    """A few sets of labels that hold all breakdowns' labels, each with the breakdowns that can be summed from it.

    Departments and cities are few, so breakdowns that differ in the place only share a set.
    """
    def others(cols: Sequence[str]) -> frozenset:
        return frozenset(cols) - set(PLACE_COLUMN.values())
    widest: dict[frozenset, dict[str, tuple[str, ...]]] = {}
    for name, cols in sorted(breakdowns.items(), key=lambda b: -len(others(b[1]))):
        home = next((w for w in widest if others(cols) <= w), others(cols))
        widest.setdefault(home, {})[name] = tuple(cols)
    return {tuple(sorted({c for cols in members.values() for c in cols})): members for members in widest.values()}


def breakdown_sums(df: DataFrame, breakdowns: Mapping[str, Sequence[str]], labels: Sequence[str],
                   extra_keys: Sequence[str], terms: Sequence[str]) -> DataFrame:
    """Sums of ``terms`` by breakdown, year, month and ``extra_keys``; ``dimension`` names the breakdown.

    Rows are first summed by each of the few :func:`joint_sets`, and its breakdowns are then summed from these sums.
    Each set has aggregates of its own, which hold its own labels only: a task that summed all sets at once would keep
    every income several times, with all labels, and spill. ``df`` is read once per set, so it is best a stored table.
    A row is left out of a breakdown when a label of that breakdown is null.
    """
    sums = [F.sum(c).alias(c) for c in terms]
    parts = []
    for own, members in joint_sets(breakdowns).items():
        joint = df.groupBy(YEAR, "month", *own, *extra_keys).agg(*sums)
        part = by_breakdown(joint, members, own).groupBy("dimension", YEAR, "month", *own, *extra_keys).agg(*sums)
        parts.append(part.select("dimension", YEAR, "month", *[
            F.col(c) if c in own else F.lit(None).cast("string").alias(c) for c in labels], *extra_keys, *terms))
    return reduce(DataFrame.unionAll, parts)


def by_breakdown(df: DataFrame, breakdowns: Mapping[str, Sequence[str]], labels: Sequence[str]) -> DataFrame:
    """Each row once per breakdown that it belongs to: ``dimension`` added, labels outside the breakdown null.

    Unlike grouping sets this keeps the rows' partitioning, and lets them be filtered before they are summed.
    """
    def row(name: str, own: Sequence[str]):
        chosen = F.struct(F.lit(name).alias("dimension"), *[
            (F.col(c) if c in own else F.lit(None)).cast("string").alias(c) for c in labels])
        return F.when(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in own], F.lit(True)), chosen)
    others = [c for c in df.columns if c not in labels]
    spread = df.select(*others, F.explode(F.array(*[row(*b) for b in breakdowns.items()])).alias("__cell"))
    return spread.where(F.col("__cell").isNotNull()).select("__cell.*", *others)


def people_terms(labelled: DataFrame, breakdowns: Mapping[str, Sequence[str]] = BREAKDOWNS) -> DataFrame:
    """One row per person with year, month, labels and the terms that the cube sums.

    ``__v`` is the income of employed people with a valid one, ``__w`` their weight. Labels that no usable
    breakdown needs are left out.
    """
    df = time_keys(labelled)
    if "grupo_edad" not in df.columns and AGE in df.columns:
        df = add_bands(df)
    df = with_formality(df)
    use = usable_breakdowns(df, breakdowns)
    if not use:
        raise ValueError("no breakdown can be computed from the given columns")
    labels = [c for c in LABEL_COLUMNS if c in df.columns and any(c in cols for cols in use.values())]
    return df.select(YEAR, "month", *labels, *measure_terms(df),
                     F.when(income_counts(df), F.col(INCOME).cast("double")).alias("__v"),
                     F.when(income_counts(df), F.col(WEIGHT).cast("double")).alias("__w"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the work folder and read again, so that several readers don't compute it anew."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def finest_cells(labelled: DataFrame, breakdowns: Mapping[str, Sequence[str]] = BREAKDOWNS) -> DataFrame:
    """The rows of :func:`people_terms` summed by year, month, all labels and income: at most one row per person."""
    rows = people_terms(labelled, breakdowns)
    terms = [*MEASURE_TERMS, "__w"]
    return stored(rows.groupBy(*[c for c in rows.columns if c not in terms]).agg(*[F.sum(c).alias(c) for c in terms]), "finest-cells")


def cube_of_cells(finest: DataFrame, breakdowns: Mapping[str, Sequence[str]] = BREAKDOWNS) -> DataFrame:
    """The cube from stored rows of :func:`people_terms` or :func:`finest_cells`."""
    use = {name: cols for name, cols in breakdowns.items() if set(cols) <= set(finest.columns)}
    labels = [c for c in LABEL_COLUMNS if c in finest.columns]
    keys = ["dimension", YEAR, "month", *labels]
    totals = (breakdown_sums(finest, use, labels, [], MEASURE_TERMS)
              .select(*keys, *[F.col(c).alias(name) for c, name in zip(MEASURE_TERMS, TOTAL_NAMES)])
              .select("*", *rate_columns()))

    # A month's incomes of one range lie in one task, which sums them to a single row per group before they are shuffled.
    incomes = stored(finest.where(F.col("__v").isNotNull()).select(YEAR, "month", *labels, income_range(F.col("__v")).alias("__b"), "__v", "__w")
                     .repartition(YEAR, "month", "__b"), "incomes")
    # The tables below are bounded by the breakdowns, months and income ranges. They are
    # checkpointed, since several branches read them and Spark would compute them for each.
    work_dir(finest.sparkSession)
    middle = middle_incomes(incomes, use, labels).checkpoint(eager=True)

    # Few incomes lie in the middle range of a group. Hashes of group and range find them before their groups are made.
    names = F.array(*map(F.lit, use))
    spots = F.array(*[F.xxhash64(F.lit(name), "__when", *cols) for name, cols in use.items()])
    when = F.xxhash64(YEAR, "month", "__b").alias("__when")
    asked = middle.select("*", when).select(F.get(spots, F.array_position(names, F.col("dimension")).cast("int") - 1).alias("__at")).distinct()
    likely = (incomes.select("*", when).select("*", F.posexplode(spots).alias("__breakdown", "__at")).join(F.broadcast(asked), "__at", "left_semi")
              .withColumn("dimension", F.get(names, "__breakdown")))
    placed = likely.select("dimension", YEAR, "month", "__b", "__v", "__w", *[
        F.when(F.col("dimension").isin([name for name, cols in use.items() if c in cols]), F.col(c)).alias(c) for c in labels])
    # One row per group of the cube, so it is small enough to broadcast whatever the number of people.
    wanted = F.broadcast(middle.select(F.struct(*keys).alias("__gk"), "__b"))
    values = (placed.select(F.struct(*keys).alias("__gk"), "__b", "__v", "__w").join(wanted, ["__gk", "__b"])
              .groupBy("__gk", "__v").agg(F.sum("__w").alias("__wv")).select("__gk.*", "__v", "__wv").checkpoint(eager=True))
    medians = rank_values(values, keys, {"median_income": (F.col("__half"), 1)}, middle.select(*keys, "__half"))
    return conform_cube(null_safe_join(totals.checkpoint(eager=True), medians, keys, "left"))


def middle_incomes(incomes: DataFrame, breakdowns: Mapping[str, Sequence[str]], labels: Sequence[str]) -> DataFrame:
    """The :func:`middle_ranges` of all groups of the cube; ``dimension`` names the breakdown.

    Each breakdown is summed straight from the incomes: joint sets of labels have nearly as many groups and ranges as
    there are incomes, and spreading those over the breakdowns would shuffle and spill many times their size.
    """
    parts = []
    for name, own in breakdowns.items():
        group = [YEAR, "month", *own]
        counted = incomes.dropna(subset=list(own)) if own else incomes
        found = middle_ranges(counted.groupBy(*group, "__b").agg(F.sum("__w").alias("__w")), group)
        parts.append(found.select(F.lit(name).alias("dimension"), YEAR, "month", *[
            (F.col(c) if c in own else F.lit(None)).cast("string").alias(c) for c in labels], "__b", "__half"))
    return reduce(DataFrame.unionAll, parts)


def indicator_cube(labelled: DataFrame, breakdowns: Mapping[str, Sequence[str]] = BREAKDOWNS) -> DataFrame:
    """The cube: twelve measures per breakdown, group, year and month.

    ``labelled`` is the person table with label columns (``apply_labels``); age bands and
    the formal-employment flag are added here when absent. Breakdowns needing an absent
    column are skipped. Label columns outside a row's breakdown are null.
    """
    return cube_of_cells(stored(people_terms(labelled, breakdowns), "people-terms"), breakdowns)


def conform_cube(cube: DataFrame) -> DataFrame:
    """Cube columns in stored order and types; absent label columns as nulls."""
    cols = []
    for c in CUBE_COLUMNS:
        if c in ("year", "month"):
            cols.append(F.col(c).cast("int").alias(c))
        elif c in MEASURES:
            cols.append(F.col(c).cast("double").alias(c))
        elif c in cube.columns:
            cols.append(F.col(c).cast("string").alias(c))
        else:
            cols.append(F.lit(None).cast("string").alias(c))
    return cube.select(*cols)
