"""Wave loading, CSV delivery round trips and the versioned cube store."""

import os
import warnings

import pytest
from pyspark.sql import functions as F

from laborcube.schema import SOURCE_COLUMN_NAMES, WAVE_COLUMN_NAMES
from laborcube.sources.waves import load_survey_waves, read_wave_csv, write_wave_csv


@pytest.fixture(scope="module")
def raw(spark, sf0001):
    return spark.read.parquet(os.path.join(sf0001, "survey_persons.parquet"))


def test_load_pads_places_and_tags_year(raw):
    out = load_survey_waves(raw, [2022])
    assert out.columns == WAVE_COLUMN_NAMES
    assert out.where(F.length("DPTO") < 2).count() == 0
    assert out.where(F.col("year") != 2022).count() == 0
    assert out.count() == raw.where("wave_year = 2022").count()


def test_load_union_law(raw):
    both = load_survey_waves(raw, [2022, 2023]).count()
    assert both == load_survey_waves(raw, [2022]).count() + load_survey_waves(raw, [2023]).count()


def test_missing_year_notice_and_failure(raw):
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        load_survey_waves(raw, [2022, 2031])
    assert any("2031" in str(w.message) for w in caught)
    with pytest.raises(ValueError):
        load_survey_waves(raw, [2030])
    with pytest.raises(KeyError, match="P6040"):
        load_survey_waves(raw.drop("P6040"), [2022])


def test_column_order_does_not_matter(raw):
    shuffled = raw.select(*reversed(raw.columns))
    a = load_survey_waves(raw, [2024]).collect()
    b = load_survey_waves(shuffled, [2024]).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_csv_round_trip_with_odd_rows(spark, raw, scratch):
    waves = load_survey_waves(raw, [2025])
    # Made-up odd rows: accents, an empty occupation, a long text, an unparsable number and a padded code.
    odd = waves.limit(3).withColumn("OFICIO_C8", F.element_at(F.array(
        F.lit("ocupación declarada, con \"comillas\" y acentos: ñandú"), F.lit(""), F.lit("x" * 3000)),
        (F.monotonically_increasing_id() % 3 + 1).cast("int")))
    rows = waves.unionByName(odd)
    text = rows.select(*[F.col(c).cast("string").alias(c) for c in SOURCE_COLUMN_NAMES])
    text = text.withColumn("P6040", F.when(F.col("ORDEN") == 1, F.lit("N/A")).otherwise(F.col("P6040")))
    text = text.withColumn("P6500", F.when(F.col("ORDEN") == 2, F.lit("12,5")).otherwise(F.col("P6500")))
    write_wave_csv(text, scratch, 2025, "ISO-8859-1", list(reversed(SOURCE_COLUMN_NAMES)))
    back = read_wave_csv(spark, scratch, [2025], "ISO-8859-1")
    expect = rows.withColumn("P6040", F.when(F.col("ORDEN") == 1, F.lit(None)).otherwise(F.col("P6040")))
    expect = expect.withColumn("P6500", F.when(F.col("ORDEN") == 2, F.lit(None)).otherwise(F.col("P6500")))
    assert back.columns == WAVE_COLUMN_NAMES
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, expect.collect()), key=str)
