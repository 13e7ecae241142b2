"""Age bands, sectors, education levels, place keys, periods and display formats."""

import pytest
from pyspark.sql import functions as F

from laborcube.functions import recodes
from laborcube.functions.periods import month_abbreviation, month_from_abbreviation, period
from laborcube.functions.text import geo_key, measure_text, shorten, trim_all


def values(spark, data, ddl, expr):
    return [r[0] for r in spark.createDataFrame(data, ddl).select(expr).collect()]


def test_age_bands(spark):
    ages = [(15,), (24,), (65,), (14,), (25,), (34,), (80,), (None,)]
    assert values(spark, ages, "P6040 int", recodes.age_band("P6040")) == [
        "15-19", "20-24", "65+", None, "25-29", "30-34", "65+", None]
    assert values(spark, [(15,), (28,), (29,), (60,), (14,)], "P6040 int", recodes.youth_band("P6040")) == [
        "15-28", "15-28", "29+", "29+", None]


def test_sector_and_education(spark):
    codes = [(0,), (1,), (4,), (35,), (68,), (96,), (100,), (None,)]
    assert values(spark, codes, "c int", recodes.sector("c")) == [
        "No clasificado", "Agro, caza, pesca", None, "Electricidad, gas, agua, desechos", "Inmobiliarias",
        "Artes, recreacion y otros servicios", None, None]
    assert values(spark, [(1,), (3,), (13,), (14,), (99,)], "c int", recodes.education_level("c")) == [
        "Sin nivel", "Primaria", "Superior", None, "No sabe"]


def test_geo_key(spark):
    names = [("Bogotá, D.C.",), ("  bogota   d.c ",), ("San Andrés",), (None,), ("Ñuñoa\tÜ",)]
    got = values(spark, names, "n string", geo_key("n"))
    assert got == ["BOGOTA, D C", "BOGOTA D C", "SAN ANDRES", "", "NUNOA U"]
    again = values(spark, [(g,) for g in got], "n string", geo_key("n"))
    assert again == got


def test_trim_unicode_space(spark):
    # Made-up cell padded with a tab, a no-break space and an ideographic space.
    assert values(spark, [("\t x y　",)], "s string", trim_all(F.col("s"))) == ["x y"]


def test_periods(spark):
    rows = spark.createDataFrame([(2024, 1), (2025, 12), (2025, None), (2025, 13)], "year int, month int")
    got = rows.select(period("year", "month").alias("p"), month_abbreviation("month").alias("a")).collect()
    assert [str(r.p) if r.p else None for r in got] == ["2024-01-01", "2025-12-01", None, None]
    assert [r.a for r in got] == ["Ene", "Dic", None, None]
    assert values(spark, [("Ago",), ("ago",), ("Xyz",)], "s string", month_from_abbreviation("s")) == [8, None, None]


@pytest.mark.parametrize("value,kind,text", [
    (11.25, "rate", "11.2%"), (11.35, "rate", "11.3%"), (None, "rate", "s/d"),
    (1_234_567.0, "count", "1.23 M"), (-2_500_000.0, "count", "-2.50 M"), (15_250.0, "count", "15.2 K"),
    (999.4, "count", "999"), (1_300_000.0, "money", "$1.30 M"), (2_345_678_901.0, "count", "2345.68 M"),
])
def test_measure_text(spark, value, kind, text):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(measure_text(F.col("v"), kind)).first()[0] == text


def test_shorten(spark):
    long = "x" * 39
    assert values(spark, [(long,), ("y" * 38,)], "s string", shorten(F.col("s"))) == ["x" * 38 + "...", "y" * 38]


def test_place_keys_fold_every_script(spark):
    assert values(spark, [("№ 5",), ("Άνω",), ("ﬁn",), (None,)], "n string", geo_key("n")) == ["NO 5", "ΑΝΩ", "FIN", ""]
