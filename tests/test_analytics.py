"""Cube analytics on a small hand-made cube."""

import datetime as dt

import pytest

from laborcube.operators import analytics as an
from laborcube.plans.dashboard import Selection, view_tables
from laborcube.schema import CUBE_COLUMNS, cube_schema


def cube_row(dimension, year, month, **values):
    r = dict.fromkeys(CUBE_COLUMNS)
    r.update(dimension=dimension, year=year, month=month, **values)
    return tuple(r[c] for c in CUBE_COLUMNS)


@pytest.fixture(scope="module")
def cube(spark):
    rows = [
        cube_row("nacional", 2024, 6, unemployment_rate=10.0, employed=100.0, population=300.0, inactive=2e6),
        cube_row("nacional", 2025, 5, unemployment_rate=9.0, employed=110.0, population=310.0),
        cube_row("nacional", 2025, 6, unemployment_rate=8.0, employed=0.0, population=320.0),
        cube_row("nacional", None, 6, unemployment_rate=99.0),
        cube_row("departamento", 2025, 5, DPTO_label="Norte", unemployment_rate=7.0),
        cube_row("departamento", 2025, 6, DPTO_label="Norte", unemployment_rate=None),
        cube_row("departamento", 2025, 6, DPTO_label="Sur", unemployment_rate=12.0),
        cube_row("departamento", 2025, 6, DPTO_label="Este", unemployment_rate=12.0),
        cube_row("departamento", 2025, 6, DPTO_label="Oeste", unemployment_rate=None),
        cube_row("sexo", 2025, 6, P3271_label="Mujer", unemployment_rate=9.0, population=170.0,
                 informality_rate=50.0, median_income=900.0, employment_rate=40.0),
        cube_row("sexo", 2025, 6, P3271_label="Hombre", unemployment_rate=7.0, population=150.0,
                 informality_rate=45.0, median_income=1000.0, employment_rate=60.0),
        cube_row("sexo", 2025, 5, P3271_label="Mujer", unemployment_rate=10.0, population=160.0),
        cube_row("sexo_edad", 2025, 6, P3271_label="Mujer", grupo_edad="15-19", population=30.0),
        cube_row("sexo_edad", 2025, 6, P3271_label="Hombre", grupo_edad="20-24", population=10.0),
        cube_row("sector", 2025, 6, RAMA2D_R4_label="B", employed=5.0, informality_rate=None),
        cube_row("sector", 2025, 6, RAMA2D_R4_label="A", employed=5.0, informality_rate=30.0),
        cube_row("sector", 2025, 5, RAMA2D_R4_label="A", employed=7.0, informality_rate=50.0),
    ]
    return spark.createDataFrame(rows, cube_schema())


def test_context_falls_back_to_national(cube):
    local = an.territory_context(cube, "departamento", "Norte").collect()
    assert {r.scope for r in local} == {"local"} and len(local) == 2
    fallback = an.territory_context(cube, "departamento", "Nowhere").collect()
    assert {r.scope for r in fallback} == {"national"} and len(fallback) == 3


def test_kpi_deltas(cube):
    got = {r.measure: r for r in an.kpi_deltas(cube, months=[6]).collect()}
    assert got["unemployment_rate"].latest == 8.0 and got["unemployment_rate"].previous == 10.0
    assert got["unemployment_rate"].delta == -2.0 and got["unemployment_rate"].direction == "down"
    assert got["employed"].delta == -100.0
    assert got["median_income"].delta is None and got["median_income"].direction is None
    assert got["unemployment_rate"].latest_period == dt.date(2025, 6, 1)


def test_latest_and_extremes(cube):
    latest = {r.place: (r.value, str(r.period)) for r in an.latest_by_territory(cube).collect()}
    assert latest == {"Norte": (7.0, "2025-05-01"), "Sur": (12.0, "2025-06-01"), "Este": (12.0, "2025-06-01")}
    ext = {r.kind: r.place for r in an.territory_extremes(an.latest_by_territory(cube)).collect()}
    assert ext == {"highest": "Este", "lowest": "Norte"}


def test_regional_gap(cube):
    gaps = [(r.DPTO_label, r.gap) for r in an.regional_gap(cube).collect()]
    assert gaps == [("Norte", -1.0), ("Este", 4.0), ("Sur", 4.0)]


def test_top_sectors_nulls_last_ties_by_label(cube):
    emp = [(r.rank, r.sector, r.employed_mean) for r in an.top_sectors_employed(cube).collect()]
    assert emp == [(1, "A", 6.0), (2, "B", 5.0)]
    inf = [(r.rank, r.sector) for r in an.top_sectors_informal(cube).collect()]
    assert inf == [(1, "A"), (2, "B")]


def test_pyramid_fills_bands(cube):
    rows = an.age_sex_pyramid(cube).collect()
    assert len(rows) == 22
    cells = {(r.grupo_edad, r.sex): (r.value, r.share) for r in rows}
    assert cells[("15-19", "Mujer")] == (30.0, 75.0)
    assert cells[("65+", "Hombre")] == (0.0, 0.0)


def test_gender_gap_and_shares(cube):
    gap = an.gender_gap_latest(cube).first()
    assert gap.td_gap == 2.0 and gap.to_gap == -20.0 and gap.income_gap_pct == pytest.approx(-10.0)
    shares = {(r.share, str(r.period)): r.value for r in an.category_share(cube).collect()}
    assert shares[("women", "2025-06-01")] == pytest.approx(100 * 170 / 320)
    assert shares[("women", "2025-05-01")] == pytest.approx(100.0)


def test_year_over_year_and_members(cube):
    yoy = {r.month: (r.rate_2024, r.rate_2025) for r in an.year_over_year(cube).collect()}
    assert yoy == {5: (None, 9.0), 6: (10.0, 8.0)}
    members = {(r.kind, r.member) for r in an.dimension_members(cube, "departamento", "DPTO_label").collect()}
    assert ("year", "2024") in members and ("month", "5") in members and ("label", "Oeste") in members
    assert ("month", "None") not in members


def test_minimum_wage(spark, cube):
    wages = spark.createDataFrame([(2024, 1300.0), (2023, 1160.0)], "year int, amount double")
    series = [(str(r.period), r.minimum_wage) for r in an.minimum_wage_series(cube, wages).collect()]
    assert series == [("2025-06-01", 1300.0)]


def test_gender_gap_needs_both_sexes_at_the_latest_period(spark, cube):
    assert an.gender_gap_latest(cube).first().td_gap == 2.0
    assert tuple(an.gender_gap_latest(cube, months=[5]).first()) == (None,) * 6


def test_tables_of_a_chosen_place(spark, cube):
    local = spark.createDataFrame([
        cube_row("dpto_sexo", 2025, 6, DPTO_label="Norte", P3271_label="Mujer", population=17.0),
        cube_row("dpto_sexo", 2025, 6, DPTO_label="Sur", P3271_label="Mujer", population=99.0)], cube_schema())
    tables = view_tables(cube.unionByName(local), "population", Selection(place="Norte"))
    assert [r.population for r in tables["population_by_period"].collect()] == [17.0]
    national = view_tables(cube.unionByName(local), "population")
    assert [r.population for r in national["population_by_period"].collect()] == [160.0, 320.0]
    assert "year_over_year" in view_tables(cube, "overview")
