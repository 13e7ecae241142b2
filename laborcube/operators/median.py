"""Exact and approximate weighted medians and exact quantiles that scale to huge groups.

The weighted median of a group is the smallest value ``v`` whose cumulative weight
(weights of values ``<= v``) reaches half of the group's total weight; no interpolation.
Only pairs with a finite value, a finite weight and a weight above zero count.

A plain running-sum window over each group's values would put every distinct value of
a group into one task, and a national group can hold a third or more of all rows. So:

1. Sum the weight per (group, distinct value): a hash aggregate with map-side combining,
   spread over the cluster by (group, value).
2. Sum those per (group, value bucket). Buckets are ``floor(log2|v| * 4096)`` with the
   sign: a monotone map into a few million codes, so a group has a bounded number of
   buckets whatever the data size, and a running sum over its buckets is cheap.
3. The bucket whose running sum first reaches the target holds the answer. Only that
   bucket's distinct values (all within 0.02% of each other) are ranked.

Weights are summed as doubles, so weights of any size count. Partitions may be added up in
any order, which moves the last digits of a sum; a running weight therefore reaches its
target when it is within ``SLACK`` of it, and a median sitting exactly at one half stays put.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborcube.operators.joins import null_safe_join


SLACK = 1e-11  # share of a group's weight that rounding in sums may move
BUCKETS_PER_OCTAVE = 4096
_SIGN_OFFSET = 1 << 33  # larger than any |floor(log2|v| * 4096)| of a double


def finite(c: Column) -> Column:
    """True for a value that is neither null, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def valid_pair(value: Column, weight: Column) -> Column:
    """The pairs a weighted median counts: finite value, finite weight above zero."""
    return finite(value) & finite(weight) & (weight > 0)


def value_bucket(v: Column) -> Column:
    """Order-preserving bucket code of a double (non-decreasing in ``v``)."""
    e = F.floor(F.log2(F.abs(v)) * BUCKETS_PER_OCTAVE)
    code = (F.when(v > 0, F.lit(_SIGN_OFFSET) + e)
            .when(v < 0, -F.lit(_SIGN_OFFSET) - e)
            .otherwise(F.lit(0)).cast("bigint"))
    # Never null, so joins on it infer no extra filter and both uses of a value table
    # keep the same plan (Spark then computes the shared part once and reuses it).
    return F.coalesce(code, F.lit(0).cast("bigint"))


def income_range(v: Column) -> Column:
    """Order-preserving range of a double, about 4% wide; null for null."""
    return F.when(v.isNotNull(), F.floor(value_bucket(v) / 256))


def middle_ranges(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group the range ``__b`` that holds its weighted median, and ``__half``, the weight to reach within it.

    ``sums`` has each group's weight ``__w`` per range, so a group has a bounded number of rows.
    """
    group = Window.partitionBy(*keys)
    running = F.sum("__w").over(group.orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = sums.select(*keys, "__b", "__w", running.alias("__cum"), (F.sum("__w").over(group) * (1 - SLACK) / 2).alias("__goal"))
    first = F.min(F.when(F.col("__cum") >= F.col("__goal"), F.col("__b"))).over(group)
    half = F.least(F.col("__goal") - (F.col("__cum") - F.col("__w")), F.col("__w") * (1 - SLACK))  # rounding can't put it out of reach
    return found.withColumn("__first", first).where(F.col("__b") == F.col("__first")).select(*keys, "__b", half.alias("__half"))


def value_weights(df: DataFrame, keys: Sequence[str], value: str, weight: str | None) -> DataFrame:
    """Weight per (group, distinct value) over the valid pairs: columns keys, __v, __wv.

    With ``weight=None`` every finite value weighs 1, which gives plain order statistics.
    """
    v = F.col(value)
    if weight is None:
        rows, w = df.where(finite(v)), F.lit(1.0)
    else:
        rows, w = df.where(valid_pair(v, F.col(weight))), F.col(weight).cast("double")
    return rows.groupBy(*keys, v.cast("double").alias("__v")).agg(F.sum(w).alias("__wv"))


def _bucket_sums(vw: DataFrame) -> DataFrame:
    """Per (group, bucket): weight, value range, running weight and the group's total weight.

    ``vw`` has the packed group key ``__gk``. The running sum is a window over one group's
    buckets, whose number is bounded whatever the size of the group.
    """
    by_bucket = (vw.withColumn("__b", value_bucket(F.col("__v")))
                 .groupBy("__gk", "__b")
                 .agg(F.sum("__wv").alias("__wb"), F.min("__v").alias("__bmin"), F.max("__v").alias("__bmax")))
    group = Window.partitionBy("__gk")
    running = group.orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (by_bucket.withColumn("__cum", F.sum("__wb").over(running))
            .withColumn("__tot", F.sum("__wb").over(group)))


def _pack(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace the group columns by one struct key; a struct compares nulls as equal."""
    return df.select(F.struct(*keys).alias("__gk"), *[c for c in df.columns if c not in keys])


def _unpack(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(f"__gk.{k}").alias(k) for k in keys], *[c for c in df.columns if c != "__gk"])


def _first_reached(reach: Column) -> Column:
    """The crossing bucket's smallest value that reaches the target; its last one, should rounding leave none."""
    return F.coalesce(F.min(F.when(reach, F.col("__v"))), F.max("__v"))


def rank_values(vw: DataFrame, keys: Sequence[str], targets: Mapping[str, tuple[Column, int]],
                given: DataFrame | None = None) -> DataFrame:
    """Smallest value per group whose running weight reaches each target.

    ``targets`` maps an output column to ``(numerator, denominator)``: the value reached is
    the smallest ``v`` with ``denominator * weight(<= v) >= numerator``. Both may refer to
    ``__tot``, the group's total weight: the median is ``(__tot, 2)`` less the slack; and to the columns
    that ``given`` has for each group. One row per group, without those that ``given`` lacks.

    Shuffles: buckets by (group, bucket); running sums by group (the crossing bucket is
    found by a second window on the same partitioning); the crossing bucket's values
    joined by (group, bucket), then ranked and reduced on that same partitioning.
    """
    packed = _pack(vw, keys)
    sums = _bucket_sums(packed)
    if given is not None:
        sums = sums.join(_pack(given, keys), "__gk")
    if len(targets) == 1:
        ((name, (num, den)),) = targets.items()
        per_target = sums.select("__gk", "__b", "__wb", "__cum", F.lit(name).alias("__t"),
                                 num.cast("double").alias("__num"), F.lit(den).alias("__den"))
    else:
        per_target = sums.select(
            "__gk", "__b", "__wb", "__cum",
            F.explode(F.array(*[F.struct(F.lit(name).alias("__t"), num.cast("double").alias("__num"),
                                         F.lit(den).alias("__den"))
                                for name, (num, den) in targets.items()])).alias("__target"))
        per_target = per_target.select("__gk", "__b", "__wb", "__cum", "__target.*")
    reached = F.when(F.col("__cum") * F.col("__den") >= F.col("__num"), F.col("__b"))
    first = per_target.withColumn("__first", F.min(reached).over(Window.partitionBy("__gk", "__t")))
    crossing = (first.where(F.col("__b") == F.col("__first"))
                .select("__gk", "__t", "__b", (F.col("__cum") - F.col("__wb")).alias("__before"), "__num", "__den"))
    inside = packed.withColumn("__b", value_bucket(F.col("__v"))).join(crossing, ["__gk", "__b"], "inner")
    ranked = inside.withColumn(
        "__cum_in",
        F.sum("__wv").over(Window.partitionBy("__gk", "__b", "__t").orderBy("__v")
                           .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    reach = (F.col("__before") + F.col("__cum_in")) * F.col("__den") >= F.col("__num")
    found = ranked.groupBy("__gk", "__b", "__t").agg(_first_reached(reach).alias("__value"))
    if len(targets) == 1:
        return _unpack(found.select("__gk", F.col("__value").alias(next(iter(targets)))), keys)
    return _unpack(found.groupBy("__gk").agg(
        *[F.max(F.when(F.col("__t") == name, F.col("__value"))).alias(name) for name in targets]), keys)


def median_from_value_weights(vw: DataFrame, keys: Sequence[str], out: str = "median") -> DataFrame:
    """Exact weighted median per group from (keys, __v, __wv) rows; one row per group."""
    return rank_values(vw, keys, {out: (F.col("__tot") * (1 - SLACK), 2)})


def weighted_median(df: DataFrame, keys: Sequence[str], value: str, weight: str,
                    out: str = "median") -> DataFrame:
    """Exact weighted median of ``value`` per ``keys`` group; groups without valid pairs absent."""
    return median_from_value_weights(value_weights(df, keys, value, weight), keys, out)


def approx_weighted_median(df: DataFrame, keys: Sequence[str], value: str, weight: str,
                           out: str = "median", rank_error: float = 0.01) -> DataFrame:
    """Weighted median within ``rank_error`` of the total weight from one half.

    Weights are summed per distinct value, then per value bucket, which settles almost every group: the crossing bucket's
    largest value when its running sum is at most (1/2 + rank_error) of the total, its
    smallest value when the weight before it is at least (1/2 - rank_error), or its only
    value. A group whose crossing bucket is heavy and mixed is ranked exactly over that
    one bucket, whose values are found again by a join with the (small) set of such groups.
    """
    valid = _pack(value_weights(df, keys, value, weight), keys)
    sums = _bucket_sums(valid)
    first = sums.withColumn("__first", F.min(F.when(F.col("__cum") * 2 >= F.col("__tot") * (1 - SLACK), F.col("__b")))
                            .over(Window.partitionBy("__gk")))
    crossing = first.where(F.col("__b") == F.col("__first")).withColumn("__before", F.col("__cum") - F.col("__wb"))
    hi = F.col("__cum") <= F.col("__tot") * F.lit(0.5 + rank_error)
    lo = F.col("__before") >= F.col("__tot") * F.lit(0.5 - rank_error)
    single = F.col("__bmin") == F.col("__bmax")
    settled = crossing.where(hi | lo | single).select(
        "__gk", F.when(single | hi, F.col("__bmax")).otherwise(F.col("__bmin")).alias(out))
    heavy = crossing.where(~(hi | lo | single)).select("__gk", "__b", "__before", "__tot")
    inside = valid.withColumn("__b", value_bucket(F.col("__v"))).join(heavy, ["__gk", "__b"], "inner")
    ranked = inside.withColumn(
        "__cum_in",
        F.sum("__wv").over(Window.partitionBy("__gk", "__b").orderBy("__v")
                           .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    reach = (F.col("__before") + F.col("__cum_in")) * 2 >= F.col("__tot") * (1 - SLACK)
    refined = ranked.groupBy("__gk", "__b").agg(_first_reached(reach).alias(out)).drop("__b")
    return _unpack(settled.unionByName(refined), keys)


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    quantiles: Sequence[float] = (0.25, 0.5, 0.75), prefix: str = "p") -> DataFrame:
    """Exact quantiles with linear interpolation at position q x (n - 1), zero-based.

    Nulls, NaN and infinities are ignored. Columns ``p25``, ``p50``, ... per group.
    """
    vw = value_weights(df, keys, value, None)
    n = F.col("__tot")
    targets: dict[str, tuple[Column, int]] = {}
    for q in quantiles:
        pos = (n - 1) * F.lit(q)
        tag = f"{prefix}{round(q * 100)}"
        targets[f"{tag}__lo"] = (F.floor(pos) + 1, 1)
        targets[f"{tag}__hi"] = (F.ceil(pos) + 1, 1)
    found = rank_values(vw, keys, targets)
    totals = vw.groupBy(*keys).agg(F.sum("__wv").cast("double").alias("__n"))
    both = null_safe_join(found, totals, keys, "inner")
    cols = []
    for q in quantiles:
        tag = f"{prefix}{round(q * 100)}"
        pos = (F.col("__n") - 1) * F.lit(q)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"{tag}__lo"), F.col(f"{tag}__hi")
        cols.append((lo + (hi - lo) * frac).alias(tag))
    return both.select(*keys, *cols)
