"""Weighted labour measures on a small table with hand-computed answers."""

import pytest
from pyspark.sql import functions as F

from laborcube.operators.measures import dimension_indicators, labour_totals, population_totals

# Made up for the test: four people in Norte and six in Sur, one of them a child.
ROWS = [
    # FT, age, OCI, DSI, weight, income, city
    (1, 33, 1, 0, 40.0, 900_000.0, "Norte"),
    (1, 51, 1, 0, 60.0, 2_500_000.0, "Norte"),
    (1, 22, 0, 1, 25.0, None, "Norte"),
    (0, 70, 0, 0, 75.0, None, "Norte"),
    (1, 28, 1, 0, 30.0, 1_100_000.0, "Sur"),
    (1, 39, 1, 0, 50.0, 700_000.0, "Sur"),
    (1, 44, 1, 0, 20.0, None, "Sur"),
    (1, 19, 0, 1, 50.0, None, "Sur"),
    (0, 16, 0, 0, 30.0, None, "Sur"),
    (0, 12, 0, 0, 20.0, None, "Sur"),
]


@pytest.fixture()
def people(spark):
    df = spark.createDataFrame(ROWS, "FT int, P6040 int, OCI int, DSI int, FEX_C18 double, P6500 double, "
                                     "AREA_label string")
    return df.withColumn("year", F.lit(2023)).withColumn("MES", F.lit(3)).withColumn("PT", F.lit(1))


def test_national_measures(people):
    row = dimension_indicators(people, [], "nacional").first()
    assert (row.population, row.working_age, row.labour_force) == (400, 380, 275)
    assert (row.employed, row.unemployed, row.inactive, row.informal, row.informality_rate) == (200, 75, 0, 0, 0)
    assert row.unemployment_rate == pytest.approx(100 * 75 / 275)
    assert row.employment_rate == pytest.approx(100 * 200 / 380)
    assert row.participation_rate == pytest.approx(100 * 275 / 380)
    # Weights by income: 50, 40, 30, 60. Exactly half of 180 is reached at the second.
    assert row.median_income == 900_000


def test_city_measures(people):
    rows = {r.AREA_label: r for r in dimension_indicators(people, ["AREA_label"], "ciudad").collect()}
    found = {c: (r.population, r.unemployment_rate, r.employment_rate, r.participation_rate, r.median_income) for c, r in rows.items()}
    assert found == {"Norte": pytest.approx((200, 20, 50, 62.5, 2_500_000)),
                     "Sur": pytest.approx((200, 100 / 3, 100 / 1.8, 150 / 1.8, 700_000))}


def test_missing_columns_raise(people):
    with pytest.raises(KeyError):
        dimension_indicators(people.drop("FEX_C18"), [], "nacional")
    with pytest.raises(KeyError):
        dimension_indicators(people, ["DPTO_label"], "departamento")


def test_group_without_adults_has_null_labour_measures(spark, people):
    child = people.limit(1).withColumn("P6040", F.lit(10)).withColumn("AREA_label", F.lit("Aldea"))
    rows = {r.AREA_label: r for r in dimension_indicators(people.unionByName(child), ["AREA_label"]).collect()}
    aldea = rows["Aldea"]
    assert aldea.population == 40
    assert aldea.working_age is None and aldea.employed is None and aldea.unemployment_rate is None


def test_null_month_forms_its_own_group_with_every_measure(people):
    lost = people.limit(2).withColumn("MES", F.lit(None).cast("int"))
    rows = dimension_indicators(people.unionByName(lost), [], "nacional").collect()
    unknown = [r for r in rows if r.month is None][0]
    # Incomes 0.9M (weight 40) and 2.5M (weight 60): half the weight is reached at 2.5M.
    assert unknown.population == 100 and unknown.median_income == 2_500_000


def test_scaling_weights_leaves_rates_and_medians(people):
    base = dimension_indicators(people, ["AREA_label"]).orderBy("AREA_label").collect()
    scaled = dimension_indicators(people.withColumn("FEX_C18", F.col("FEX_C18") * 3.5),
                                  ["AREA_label"]).orderBy("AREA_label").collect()
    for a, b in zip(base, scaled):
        for m in ("unemployment_rate", "employment_rate", "participation_rate", "median_income"):
            assert getattr(a, m) == pytest.approx(getattr(b, m))


def test_totals_by_group(people):
    pop = {r.AREA_label: r for r in population_totals(people, ["AREA_label"]).collect()}
    assert pop["Norte"].labour_force == 125 and pop["Sur"].labour_force == 150
    lab = labour_totals(people, []).collect()[0]
    assert lab.working_age == 380 and lab.unemployed == 75
