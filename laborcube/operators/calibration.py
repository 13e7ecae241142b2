"""Survey weights adjusted to published totals.

Every month has two sets of margins: the published number of people of each status, and each
department's share of the month. A person's weight is multiplied by one factor of their status and one of
their department, so that both sets are met. Only the month's cells (status by department) decide the
factors; Spark sums them up over all people, solves the months side by side and joins the factors back.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborcube.operators.measures import adult, time_keys
from laborcube.schema import AGE, PERSON_KEY, WEIGHT

STATUSES = ["young", "employed", "unemployed", "other"]
PRECISION = 1e-10


def survey_status() -> Column:
    """Under working age (or of unknown age), employed, unemployed or other; the first that fits."""
    return (F.when(~F.coalesce(adult(AGE), F.lit(False)), "young").when(F.col("OCI") == 1, "employed")
            .when(F.col("DSI") == 1, "unemployed").otherwise("other"))


def published_people(official: DataFrame) -> DataFrame:
    """People of each status per month from the published totals, which are in thousands."""
    employed, unemployed, adults = F.col("employed"), F.col("unemployed"), F.col("working_age")
    counts = [F.col("population") - adults, employed, unemployed, adults - employed - unemployed]
    return official.select("year", "month", *[(c * 1000).alias(f"total_{s}") for c, s in zip(counts, STATUSES)]).dropna()


def has_solution(cells: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> bool:
    """Whether positive factors of rows and columns can give the non-zero ``cells`` these margins.

    They can if, for any set of columns, the rows with nothing outside the set need no more than the
    columns' total, and exactly that only where the set's columns have nothing in any other row.
    """
    filled = cells > 0
    slack = 1e-9 * rows.sum()
    for size in range(len(columns) + 1):
        for chosen in combinations(range(len(columns)), size):
            inside = np.isin(np.arange(len(columns)), chosen)
            bound = ~filled[:, ~inside].any(axis=1)
            room = columns[inside].sum() - rows[bound].sum()
            if room < -slack or room <= slack and filled[~bound][:, inside].any():
                return False
    return True


def margin_factors(cells: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray | None:
    """A factor for each of the ``cells`` that gives them the margins ``rows`` and ``columns``; None if nothing can.

    A factor is the product of one number per row and one per column. Given those of the columns, those of
    the rows follow; what is left is a smooth convex problem in as many unknowns as there are columns.
    """
    cells, rows, columns = (np.asarray(a, float) for a in (cells, rows, columns))
    used_rows, used_columns = rows > 0, columns > 0
    part, need, total = cells[np.ix_(used_rows, used_columns)], rows[used_rows], columns[used_columns]
    if (columns < 0).any() or not len(need) or not has_solution(part, need, total):
        return None
    logs = np.log(part, where=part > 0, out=np.full(part.shape, -np.inf))
    chosen = np.zeros(len(total))

    def state(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The convex function's value, the row-wise shares and the excess over the column totals."""
        moved = logs + at
        top = moved.max(axis=1, keepdims=True)
        share = np.exp(moved - top)
        size = share.sum(axis=1, keepdims=True)
        share /= size
        return float(need @ (top + np.log(size))[:, 0] - total @ at), share, need @ share - total

    value, share, excess = state(chosen)
    for _ in range(200):
        if np.abs(excess / total).max() < PRECISION:
            break
        curve = np.diag(need @ share) - share.T @ (share * need[:, None])
        step = np.linalg.lstsq(curve, excess, rcond=1e-13)[0]
        length = 1.0
        while length > 1e-12 and state(chosen - length * step)[0] > value - 1e-4 * length * float(step @ excess) + 1e-15 * abs(value):
            length /= 2
        chosen = chosen - length * step
        value, share, excess = state(chosen)
    if np.abs(excess / total).max() > 1e-7:
        return None
    factors = np.zeros_like(cells)
    factors[np.ix_(used_rows, used_columns)] = np.divide(share * need[:, None], part, where=part > 0, out=np.zeros_like(part))
    return factors


def _month_factors(cells: pd.DataFrame) -> pd.DataFrame:
    """Factors of one month's departments (rows) and statuses."""
    weights = cells[STATUSES].to_numpy()
    totals = cells[[f"total_{s}" for s in STATUSES]].to_numpy()[0]
    each = weights.sum(axis=1)
    factors = margin_factors(weights, each / each.sum() * totals.sum(), totals) if each.sum() > 0 else None
    return cells[["year", "month", "DPTO"]].assign(**{s: np.nan if factors is None else factors[:, i] for i, s in enumerate(STATUSES)})


def calibrate_weights(people: DataFrame, official: DataFrame) -> DataFrame:
    """One row per person with the survey weight and ``calibrated_weight``.

    In each month every status of :func:`survey_status` sums to its published total, and every department
    keeps its share of the month's weight. The weight is null in a month that is null or not published, or
    whose people allow no such weights, for instance because a department has children only and too large a share.
    """
    persons = time_keys(people).dropDuplicates(PERSON_KEY).withColumn("status", survey_status())
    sums = [F.sum(F.when(F.col("status") == s, F.col(WEIGHT)).otherwise(F.lit(0.0))).alias(s) for s in STATUSES]
    cells = persons.groupBy("year", "month", "DPTO").agg(*sums).join(published_people(official), ["year", "month"])
    factors = (cells.groupBy("year", "month").applyInPandas(_month_factors, "year int, month int, DPTO string, " + ", ".join(f"{s} double" for s in STATUSES))
               .select("year", "month", "DPTO", F.expr(f"stack({len(STATUSES)}, {', '.join(f'{s!r}, {s}' for s in STATUSES)}) as (status, factor)"))
               .where(~F.isnan("factor")))
    return persons.join(factors, ["year", "month", "DPTO", "status"], "left").select(
        *PERSON_KEY, "year", "month", WEIGHT, (F.col(WEIGHT) * F.col("factor")).alias("calibrated_weight"))
