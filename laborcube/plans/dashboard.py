"""Chart tables of the dashboard views, computed from the cube and a user selection.

Each view is a set of named DataFrames, one per chart or table on the page. For serving,
``view_payload`` stacks a view's tables as JSON rows (``view, chart, row``), a long format
a web front end can render without knowing each table's schema.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborcube.operators import analytics as an
from laborcube.operators import places
from laborcube.operators.measures import ratio

VIEWS = ["overview", "population", "employed", "unemployed", "gaps", "method"]


@dataclass
class Selection:
    """What the user picked: years, months and an optional department or metro area."""

    years: list[int] | None = None
    months: list[int] | None = None
    level: str = "departamento"
    place: str | None = None
    measure: str = "unemployment_rate"
    selected_month: int = 6
    extra: dict = field(default_factory=dict)


def _maps(cube: DataFrame, sel: Selection, measure: str, shapes: DataFrame | None,
          points: DataFrame | None) -> dict[str, DataFrame]:
    out = {}
    deps = an.latest_by_territory(cube, measure, "departamento", sel.years, sel.months)
    out["department_latest"] = deps
    out["department_extremes"] = an.territory_extremes(deps)
    if shapes is not None:
        out["department_map"] = places.match_regions(deps, places.read_region_gazetteer(shapes), measure)
    cities = an.latest_by_territory(cube, measure, "ciudad", sel.years, sel.months)
    out["city_extremes"] = an.territory_extremes(cities)
    if points is not None:
        geo = places.geocode_cities(cities, points, measure)
        out["city_map"] = places.city_marker_sizes(geo).join(geo.drop("value"), "AREA_label")
    return out


def view_tables(cube: DataFrame, view: str, sel: Selection | None = None, wages: DataFrame | None = None,
                shapes: DataFrame | None = None, points: DataFrame | None = None) -> dict[str, DataFrame]:
    """The named chart tables of one view."""
    sel = sel or Selection()
    lvl = "ciudad" if sel.level == "ciudad" else "dpto"
    here = an.for_place(cube, sel.level, sel.place)
    if view == "overview":
        out = {
            "kpis": an.kpi_deltas(cube, sel.level, sel.place, sel.years, sel.months or [sel.selected_month]),
            "trend": an.trend_series(cube, sel.level, sel.place, sel.years, sel.selected_month),
            "year_over_year": an.year_over_year(cube, sel.level, sel.place, sel.years, sel.months),
        }
        out.update(_maps(cube, sel, sel.measure, shapes, points))
        return out
    if view == "population":
        return {
            "population_by_period": an.population_by_period(here, years=sel.years, months=sel.months),
            "shares": an.category_share(here, years=sel.years, months=sel.months),
            "pyramid": an.age_sex_pyramid(cube, "population", lvl, sel.place, sel.years, sel.months),
            "by_education": an.period_mean_by_category(here, "educacion", "P3042_label", "population",
                                                       years=sel.years, months=sel.months),
            "by_marital_status": an.period_mean_by_category(here, "estado_civil", "P6070_label", "population",
                                                            years=sel.years, months=sel.months),
            "composition": an.composition_shares(here, sel.years, sel.months),
            **_maps(cube, sel, "population", shapes, None),
        }
    if view == "employed":
        out = {
            "kpis": an.kpi_deltas(cube, sel.level, sel.place, sel.years, sel.months or [sel.selected_month]),
            "trend": an.trend_series(cube, sel.level, sel.place, sel.years, sel.selected_month),
            "top_sectors": an.top_sectors_employed(cube, sel.years, sel.months),
            "top_informal_sectors": an.top_sectors_informal(cube, sel.years, sel.months),
            "top_cities": an.top_cities(cube, sel.years, sel.months, measures=("employed",)),
            "pyramid": an.age_sex_pyramid(cube, "employed", lvl, sel.place, sel.years, sel.months),
            "by_position": an.period_mean_by_category(here, "posicion_ocupacional", "P6430_label", "employed",
                                                      years=sel.years, months=sel.months),
            "by_education": an.period_mean_by_category(here, "educacion", "P3042_label", "employed",
                                                       years=sel.years, months=sel.months),
        }
        if wages is not None:
            out["income_vs_minimum_wage"] = an.income_vs_minimum_wage(cube, wages, sel.years, sel.months)
        out.update(_maps(cube, sel, "employment_rate", shapes, points))
        return out
    if view == "unemployed":
        deps = an.in_periods(an.dated(cube).where(F.col("dimension") == "departamento"), sel.years, sel.months)
        return {
            "kpis": an.kpi_deltas(cube, sel.level, sel.place, sel.years, sel.months or [sel.selected_month]),
            "trend": an.trend_series(cube, sel.level, sel.place, sel.years, sel.selected_month),
            "pyramid": an.age_sex_pyramid(cube, "unemployed", lvl, sel.place, sel.years, sel.months),
            "top_cities": an.top_cities(cube, sel.years, sel.months, measures=("unemployed",)),
            "by_education": an.period_mean_by_category(here, "educacion", "P3042_label", "unemployed",
                                                       years=sel.years, months=sel.months),
            "inactivity": deps.select("period", "DPTO_label",
                                      ratio(F.col("inactive"), F.col("working_age")).alias("inactivity_rate")),
            **_maps(cube, sel, "unemployment_rate", shapes, points),
        }
    if view == "gaps":
        out = {
            "gender_gap_latest": an.gender_gap_latest(cube, sel.years, sel.months, lvl, sel.place),
            "gender_gap_series": an.gender_gap_series(here, sel.years, sel.months),
            "series_by_sex": an.series_by_sex(cube, sel.years, sel.months, lvl, sel.place),
            "youth_gap": an.youth_gap(here, sel.years, sel.months),
            "regional_gap": an.regional_gap(cube, sel.years, sel.months),
        }
        if wages is not None:
            out["minimum_wage_series"] = an.minimum_wage_series(cube, wages, sel.years, sel.months)
        return out
    if view == "method":
        return {"cube_row_counts": an.cube_row_counts(cube)}
    raise ValueError(f"unknown view {view!r}; expected one of {VIEWS}")


def view_payload(view: str, tables: dict[str, DataFrame]) -> DataFrame:
    """A view's tables stacked as (view, chart, row as JSON)."""
    parts = [df.select(F.lit(view).alias("view"), F.lit(name).alias("chart"),
                       F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
