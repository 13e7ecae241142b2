"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` where null matches null, keeping one copy of each key.

    Cube keys are null both for a rolled-up label and for a missing month, so a plain
    equality join would lose those rows. Spark plans ``<=>`` as an ordinary hash or
    sort-merge equi-join key.
    """
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[F.col(c) for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys])
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])
