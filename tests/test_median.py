"""Exact and approximate weighted medians and exact quantiles."""

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from laborcube.operators.median import approx_weighted_median, exact_quantiles, weighted_median

NAN, INF = float("nan"), float("inf")


def brute_median(pairs):
    """Smallest value whose cumulative weight reaches half of the valid total."""
    ok = [(v, w) for v, w in pairs if v is not None and w is not None and math.isfinite(v)
          and math.isfinite(w) and w > 0]
    if not ok:
        return None
    units = {}
    for v, w in ok:
        units[v] = units.get(v, 0) + Fraction(w)
    total = sum(units.values())
    cum = 0
    for v in sorted(units):
        cum += units[v]
        if 2 * cum >= total * (1 - Fraction(1, 10**11)):
            return v


def median_of(spark, values, weights):
    df = spark.createDataFrame([("g", v, w) for v, w in zip(values, weights)], "g string, v double, w double")
    rows = weighted_median(df, ["g"], "v", "w", "m").collect()
    return rows[0].m if rows else None


@pytest.mark.parametrize("values,weights,expected", [
    ([1, 2, 3, 4, 5], [1, 1, 1, 1, 1], 3),
    ([1, 10, 100], [1, 100, 1], 10),
    ([NAN, NAN], [1, 1], None),
    ([1, 2], [1, 1], 1),
    ([1, 2, 3], [0, -1, 0.5], 3),
    ([1, 2, INF], [1, NAN, 9], 1),
    ([0.0, -5.0, 7.0], [1, 1, 1], 0.0),
    ([1, 2], [1e-7, 4e-7], 2),
    ([1, 2, 3], [1e13, 3e13, 1e13], 2),
    ([1, 2], [0.1 + 0.2, 0.3], 1),
])
def test_fixture_cases(spark, values, weights, expected):
    got = median_of(spark, [float(v) for v in values], [float(w) for w in weights])
    assert got == expected


pairs = st.lists(st.tuples(st.one_of(st.floats(-1e7, 1e7, allow_nan=False), st.sampled_from([0.0, 1.0, 1.0001])),
                           st.floats(0, 50, allow_nan=False)), min_size=1, max_size=40)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(groups=st.lists(pairs, min_size=1, max_size=4))
def test_matches_brute_force(spark, groups):
    rows = [(i, float(v), float(w)) for i, g in enumerate(groups) for v, w in g]
    df = spark.createDataFrame(rows, "g int, v double, w double").repartition(3)
    got = {r.g: r.m for r in weighted_median(df, ["g"], "v", "w", "m").collect()}
    for i, g in enumerate(groups):
        assert got.get(i) == brute_median(g)


def test_splitting_a_weight_changes_nothing(spark):
    base = [("a", float(v), float(w)) for v, w in [(5, 2), (7, 3), (9, 5), (11, 1)]]
    split = [("a", 7.0, 1.0), ("a", 7.0, 2.0)] + [r for r in base if r[1] != 7.0]
    one = weighted_median(spark.createDataFrame(base, "g string, v double, w double"), ["g"], "v", "w").first()
    two = weighted_median(spark.createDataFrame(split, "g string, v double, w double"), ["g"], "v", "w").first()
    assert one.median == two.median == 9.0


def test_null_keys_are_groups(spark):
    df = spark.createDataFrame([(None, 1.0, 1.0), (None, 3.0, 5.0), ("x", 2.0, 1.0)], "g string, v double, w double")
    got = {r.g: r.median for r in weighted_median(df, ["g"], "v", "w").collect()}
    assert got == {None: 3.0, "x": 2.0}


def test_approximate_rank_bound(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in range(6):
        values = np.round(rng.lognormal(13, 1, 3000), -3 + (g % 3))
        weights = rng.uniform(0.5, 50, 3000)
        rows += [(g, float(v), float(w)) for v, w in zip(values, weights)]
    # A heavy, mixed bucket: many close values carrying most of the weight.
    rows += [(9, 1_000_000.0 + i, 10.0) for i in range(50)] + [(9, 10.0, 1.0), (9, 1e9, 1.0)]
    df = spark.createDataFrame(rows, "g int, v double, w double")
    got = {r.g: r.m for r in approx_weighted_median(df, ["g"], "v", "w", "m", 0.01).collect()}
    for g in {r[0] for r in rows}:
        vs = np.array([r[1] for r in rows if r[0] == g])
        ws = np.array([r[2] for r in rows if r[0] == g])
        total, m = ws.sum(), got[g]
        assert ws[vs < m].sum() <= 0.51 * total + 1e-6
        assert ws[vs <= m].sum() >= 0.49 * total - 1e-6


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(0, 100, 997).round(1)
    df = spark.createDataFrame([("a", float(v)) for v in values] + [("a", None), ("a", NAN)], "k string, x double")
    row = exact_quantiles(df, ["k"], "x").first()
    for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        assert getattr(row, col) == pytest.approx(float(np.quantile(values, q)), rel=1e-12, abs=1e-9)


def test_no_python_udf_in_plan(spark):
    df = spark.createDataFrame([("a", 1.0, 1.0)], "g string, v double, w double")
    plan = weighted_median(df, ["g"], "v", "w")._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
