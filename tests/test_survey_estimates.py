"""Weights, incomes, places and checks of the survey, each against a plain calculation over small made-up rows."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from laborcube.operators import (calibration, imputation, pay_gap, screening,
                                 )
from laborcube.operators.cube import add_bands

PEOPLE = ("DIRECTORIO long, SECUENCIA_P long, ORDEN long, year int, MES int, PER long, P6040 int, P3271 int, P6430 int, P3042 int, "
          "DPTO string, OCI int, DSI int, FFT int, P6500 double, FEX_C18 double")


def random_people(n=700, seed=5):
    """Rows in the order of ``PEOPLE``, with gaps, copies and incomes that no figure should use."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        work = draw.choice([(1, None, None), (1, None, None), (1, None, None), (None, 1, None), (None, None, 1), (None, None, None)])
        income = draw.choice([None, None, math.nan, math.inf, 0.0, *[100.0 * draw.randint(1, 40) for _ in range(12)]])
        rows.append((i // 5, 1, i, draw.choice([2023, 2024]), draw.choice([None, 1, 1, 2, 2]), 2024, draw.choice([None, 9, 14, 15, 28, 40, 41, 70]),
                     draw.choice([1, 2]), draw.choice([None, 1, 1, 4, 6]), draw.choice([None, 2, 3, 4]), draw.choice(["05", "11", "A"]),
                     *work, income, draw.choice([0.5, 1.0, 2.5])))
    return rows + rows[:20]


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame(random_people(), PEOPLE).repartition(4)


@pytest.fixture(scope="module")
def named():
    columns = [c.split()[0] for c in PEOPLE.split(", ")]
    return [dict(zip(columns, r)) for r in random_people()]


def usable(x):
    return x is not None and math.isfinite(x)


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


PERSON = ("DIRECTORIO", "SECUENCIA_P", "ORDEN")


# ------------------------------------------------------------------- calibrated weights

OFFICIAL = "year int, month int, employed double, unemployed double, working_age double, population double"


def test_calibrated_weights_meet_both_sets_of_totals(spark, people, named):
    official = spark.createDataFrame([(2023, 1, 0.5, 0.1, 0.9, 1.1), (2024, 1, 0.3, 0.2, 0.7, 0.9), (2024, 2, 0.5, None, 0.9, 1.1)], OFFICIAL)
    found = by_key(calibration.calibrate_weights(people, official), *PERSON)
    persons = {tuple(p[k] for k in PERSON): p for p in named}
    assert found.keys() == persons.keys()
    for year, totals in ((2023, [200, 500, 100, 300]), (2024, [200, 300, 200, 200])):
        before, after = np.zeros((3, 4)), np.zeros((3, 4))
        for key, p in persons.items():
            if (p["year"], p["MES"]) == (year, 1):
                status = 0 if (p["P6040"] or 0) < 15 else 1 if p["OCI"] == 1 else 2 if p["DSI"] == 1 else 3
                at = ["05", "11", "A"].index(p["DPTO"]), status
                before[at] += p["FEX_C18"]
                after[at] += found[key].calibrated_weight
        assert after.sum(0) == pytest.approx(totals, rel=1e-6)
        assert after.sum(1) / after.sum() == pytest.approx(before.sum(1) / before.sum(), rel=1e-6)
        factors = np.log(after / before)  # one number per status plus one per department
        assert factors - factors[:1] - factors[:, :1] + factors[0, 0] == pytest.approx(np.zeros((3, 4)), abs=1e-6)
    assert all(r.calibrated_weight is None for r in found.values() if (r.year, r.month) not in ((2023, 1), (2024, 1)))
    scaled = by_key(calibration.calibrate_weights(people.withColumn("FEX_C18", F.col("FEX_C18") * 7), official), *PERSON)
    assert all(scaled[k].calibrated_weight == (r.calibrated_weight and pytest.approx(r.calibrated_weight, rel=1e-6)) for k, r in found.items())


def test_months_that_allow_no_weights_have_none():
    children_only = np.array([[5.0, 0, 0, 0], [1, 1, 1, 1]])
    assert calibration.margin_factors(children_only, np.array([60.0, 40]), np.array([30.0, 30, 20, 20])) is None
    nobody_unemployed = np.array([[1.0, 1, 0, 1], [1, 1, 0, 1]])
    assert calibration.margin_factors(nobody_unemployed, np.array([50.0, 50]), np.array([30.0, 30, 20, 20])) is None
    assert calibration.margin_factors(nobody_unemployed, np.array([50.0, 50]), np.array([50.0, 30, 0, 20])) == pytest.approx(
        np.array([[25.0, 15, 0, 10], [25, 15, 0, 10]]))


# ------------------------------------------------------------------------------ incomes

def test_missing_incomes_come_from_the_nearest_respondent(people, named):
    found = by_key(imputation.impute_income(people), *PERSON)
    groups = defaultdict(dict)
    for p in named:
        if p["OCI"] == 1:
            groups[p["year"], p["P3271"], p["P6430"]][tuple(p[k] for k in PERSON)] = p
    assert found.keys() == {k for g in groups.values() for k in g}
    filled = 0
    for (_, _, position), group in groups.items():
        last = [(p["P3042"] is None, p["P3042"] or 0, p["P6040"] is None, p["P6040"] or 0, p["DPTO"], *k) for k, p in group.items()]
        line = [key[-3:] for key in sorted(last)]
        for at, key in enumerate(line):
            own = group[key]["P6500"]
            if usable(own):
                expected = (own, False, None, None, None)
            else:
                near = [k for k in line[:at][::-1] + line[at + 1:] if usable(group[k]["P6500"])]
                expected = (group[near[0]]["P6500"], True, *near[0]) if near and position != 6 else (None, False, None, None, None)
                filled += bool(expected[1])
            row = found[key]
            assert (row.income, row.imputed, row.donor_DIRECTORIO, row.donor_SECUENCIA_P, row.donor_ORDEN) == expected
    assert filled > 30


def test_looking_for_respondents_takes_no_frame_of_all_following_rows(people):
    # Such a frame is scanned anew for each row, so its time grows with the square of a group.
    plan = imputation.impute_income(people)._jdf.queryExecution().optimizedPlan().toString()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


@pytest.fixture(scope="module")
def labelled(people):
    sector = F.when(F.col("P6430").isNotNull(), F.when(F.col("ORDEN") % 3 == 0, "farming").otherwise("trade"))
    labels = {"DPTO_label": "DPTO", "AREA_label": "DPTO", "P6430_label": "P6430", "P3271_label": "P3271", "CLASE_label": "P3271",
              "P6070_label": "P6430", "P3042_label": "P3042"}
    return add_bands(people).select("*", sector.alias("RAMA2D_R4_label"), *[F.col(c).cast("string").alias(name) for name, c in labels.items()])


def test_pay_gap_parts_equal_a_regression_over_people(labelled):
    found = by_key(pay_gap.explain_pay_gap(labelled), "year")
    table = [r for r in labelled.where("OCI = 1").collect() if usable(r.P6500) and r.P6500 > 0]
    assert len(found) == 2
    for (year,), row in found.items():
        rows = [r for r in table if r.year == year]
        weight, pay = np.array([r.FEX_C18 for r in rows]), np.log([r.P6500 for r in rows])
        woman = np.array([r.P3271 == 2 for r in rows], float)
        terms, part_of = [np.ones(len(rows)), woman], [None, None]
        for part, column in pay_gap.PARTS.items():
            for level in sorted({str(r[column]) for r in rows})[1:]:  # the first level is left out
                terms.append(np.array([str(r[column]) == level for r in rows], float))
                part_of.append(part)
        design = np.array(terms).T
        worth = np.linalg.solve(design.T @ (design * weight[:, None]), design.T @ (weight * pay))
        shares = np.average(design, axis=0, weights=weight * (1 - woman)) - np.average(design, axis=0, weights=weight * woman)
        for part in pay_gap.PARTS:
            assert row[part] == pytest.approx(sum(w * s for w, s, p in zip(worth, shares, part_of) if p == part), abs=1e-9)
        assert row.unexplained_part == pytest.approx(-worth[1], abs=1e-9) and row.n_valid == len(rows)
        assert row.gap == pytest.approx(row.unexplained_part + sum(row[p] for p in pay_gap.PARTS), abs=1e-9)


def test_no_pay_gap_without_both_sexes(labelled):
    assert pay_gap.explain_pay_gap(labelled.where("P3271 = 1")).count() == 0


# -------------------------------------------------------------------------------- rates

CUBE = ("dimension string, DPTO_label string, AREA_label string, year int, month int, unemployment_rate double, employment_rate double, "
        "participation_rate double, informality_rate double")


# --------------------------------------------------------------------- records and places

def test_screened_records_are_split_and_counted(spark, scratch):
    whole = (1, 1, 1, 2024, 5, 2024, 40, 1, 1, 1, "05", 1, None, None, 100.0, 1.0)
    columns = [c.split()[0] for c in PEOPLE.split(", ")]
    changes = [{}, {}, {}, {"ORDEN": 2, "MES": 13}, {"ORDEN": 3, "P6040": None, "FEX_C18": math.nan}, {"ORDEN": 4, "PER": 2023, "DSI": 1},
               {"ORDEN": 5, "OCI": None}, {"ORDEN": 6, "OCI": None, "P6040": 14}, {"ORDEN": 7, "FEX_C18": 0.0, "DPTO": None}, {"ORDEN": 1, "year": 2023, "DIRECTORIO": 2}]
    records = spark.createDataFrame([tuple((dict(zip(columns, whole)) | change).values()) for change in changes], PEOPLE)
    root = f"{scratch}/screened"
    found = by_key(screening.screen_records(records.withColumn("DPTO_label", F.col("DPTO")), root), "year", "rule")
    assert {k[1]: r.n_rows for k, r in found.items() if k[0] == 2024} == {
        "no_month": 1, "no_age": 1, "no_weight": 2, "wrong_year": 1, "unknown_place": 1, "two_statuses": 1, "no_status": 1, "repeated": 2, "any": 7}
    assert found[2024, "any"].share == pytest.approx(700 / 9) and found[2023, "wrong_year"].share == 100.0 and found[2023, "no_age"].n_rows == 0
    accepted, rejected = (spark.read.parquet(f"{root}/status={s}") for s in ("accepted", "rejected"))
    assert sorted(r.ORDEN for r in accepted.collect()) == [1, 6] and rejected.count() == 8
    assert {tuple(r.failed) for r in rejected.where("ORDEN in (3, 4)").collect()} == {("no_age", "no_weight"), ("wrong_year", "two_statuses")}
