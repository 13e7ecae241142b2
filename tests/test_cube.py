"""The grouping-sets cube equals breakdowns computed one at a time, in a bounded plan."""


import pytest
from pyspark.sql import functions as F

from compare import diff_rows
from laborcube.operators.cube import breakdown_sums, finest_cells, indicator_cube, joint_sets, middle_incomes
from laborcube.operators.measures import dimension_indicators
from laborcube.plans import pipeline
from laborcube.schema import BREAKDOWNS, CUBE_COLUMNS


@pytest.fixture(scope="module")
def labelled(spark, sf0001):
    return pipeline.labelled(spark, sf0001).cache()


def test_cube_equals_stacked_breakdowns(labelled):
    cube = indicator_cube(labelled)
    stacked = None
    for name, cols in BREAKDOWNS.items():
        part = dimension_indicators(labelled, list(cols), name)
        stacked = part if stacked is None else stacked.unionByName(part, allowMissingColumns=True)
    stacked = stacked.select(*[F.col(c) if c in stacked.columns else F.lit(None).cast("string").alias(c)
                               for c in CUBE_COLUMNS])
    assert diff_rows(cube.columns, [tuple(r) for r in cube.collect()],
                     stacked.columns, [tuple(r) for r in stacked.collect()]) == []


def test_plan_is_bounded(spark, sf0001):
    # The person table is scanned once, when the cell table is checkpointed; the cube's own
    # plan reads only that table. Neither grows with the number of breakdowns.
    plan = indicator_cube(pipeline.labelled(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 0
    assert "PythonUDF" not in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_breakdown_with_missing_column_is_skipped(labelled):
    cube = indicator_cube(labelled.drop("AREA_label"))
    dims = {r.dimension for r in cube.select("dimension").distinct().collect()}
    assert "ciudad" not in dims and "ciudad_sexo" not in dims and "dpto_sexo" in dims


def test_medians_of_widely_spread_incomes(labelled):
    # Incomes made up for the test: nearly all different, some zero or negative, over many orders of magnitude.
    draw = F.pmod(F.xxhash64("DIRECTORIO", "SECUENCIA_P", "ORDEN"), F.lit(4001)) - 800
    people = labelled.withColumn("P6500", (draw * F.abs(draw) * 7).cast("double"))
    some = {name: BREAKDOWNS[name] for name in ("nacional", "sexo")}
    found = {(r.year, r.month, r.dimension, r.P3271_label): r.median_income for r in indicator_cube(people, some).collect()}
    plain = {(r.year, r.month, "sexo", r.P3271_label): r.median_income for r in dimension_indicators(people).collect()}
    plain |= {(r.year, r.month, "nacional", None): r.median_income for r in dimension_indicators(people, [], "nacional").collect()}
    assert found == plain


def test_people_are_summed_before_they_are_spread_over_breakdowns(labelled):
    people = labelled.limit(300)
    assert finest_cells(people.unionAll(people)).count() <= 300


def test_few_joint_sets_hold_every_breakdown_once():
    joint = joint_sets(BREAKDOWNS)
    assert len(joint) <= 7
    assert sorted(name for members in joint.values() for name in members) == sorted(BREAKDOWNS)
    assert all(set(cols) <= set(own) for own, members in joint.items() for cols in members.values())


def test_sums_do_not_multiply_rows_by_joint_sets(labelled):
    labels = sorted({c for cols in BREAKDOWNS.values() for c in cols})
    plan = breakdown_sums(labelled.withColumn("month", F.col("MES")), BREAKDOWNS, labels, ["P6500"], ["FEX_C18"])._jdf.queryExecution().optimizedPlan()
    assert "Expand" not in plan.toString()


def test_incomes_are_summed_without_spreading_them_over_the_breakdowns(spark):
    rows = [(2024, 1, "a", 10, 1.0), (2024, 1, "a", 20, 3.0), (2024, 1, "b", 10, 5.0), (2024, 1, None, 30, 20.0)]
    incomes = spark.createDataFrame(rows, "year int, month int, DPTO_label string, __b long, __w double")
    found = middle_incomes(incomes, {"nacional": (), "departamento": ("DPTO_label",)}, ["DPTO_label"])
    assert {(r.dimension, r.DPTO_label): r["__b"] for r in found.collect()} == {
        ("nacional", None): 30, ("departamento", "a"): 20, ("departamento", "b"): 10}
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()
