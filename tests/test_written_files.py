"""Jobs that publish files: what they write equals what they return."""

import json
import os
from glob import glob

from laborcube.operators.analytics import kpi_deltas
from laborcube.plans import pipeline, queries
from laborcube.session import table_version, work_dir


def newest(spark, name):
    return max(glob(f"{work_dir(spark)}/{name}-*"), key=os.path.getmtime)


def test_label_mappings_are_written_as_json(spark, sf0001):
    rows = queries.label_mappings(spark, sf0001).collect()
    lines = [json.loads(x) for part in glob(newest(spark, "label-mappings") + "/part-*") for x in open(part, encoding="utf-8")]
    assert len(lines) == len({r[0] for r in rows})


def test_an_empty_slice_has_a_row_per_measure(spark, sf0001):
    rows = kpi_deltas(pipeline.cube(spark, sf0001), years=[1900], measures=["unemployment_rate", "employed"]).collect()
    assert {r.measure for r in rows} == {"unemployment_rate", "employed"} and all(r.latest is None for r in rows)


def test_a_rewritten_table_is_noticed(spark, scratch):
    seen = []
    for rows in (3, 3, 4):
        spark.range(rows).coalesce(1).write.mode("overwrite").parquet(f"{scratch}/people.parquet")
        seen.append(table_version(spark, scratch, "people"))
        assert table_version(spark, scratch, "people") == seen[-1]
    assert len(set(seen)) == 3
