"""Formal-sector and formal-employment rules against a plain Python reading of the rules."""

import itertools
import random

from pyspark.sql import types as T

from laborcube.functions.formality import (
    formal_employment, formal_sector, formality_rule, health_cover, pension_cover,
)
from laborcube.schema import FORMALITY_INPUTS


def eq(x, *values):
    return x is not None and x in values


def skilled(occ):
    try:
        group = int(occ[:2]) if occ is not None else 0
    except ValueError:
        group = 0
    return 1 if group <= 20 else 0


def size(p3069):
    if p3069 is None:
        return None
    return 1 if p3069 >= 4 else (0 if p3069 <= 3 else None)


def proxy(r):
    if eq(r["P6430"], 5):
        return size(r["P3069"])
    if eq(r["P6430"], 4):
        return skilled(r["OFICIO_C8"])
    return None


def by_answers(a, b, fallback):
    if eq(a, 1):
        return 1
    if eq(a, 2, 9):
        return {1: 1, 2: 0}.get(b, fallback if b == 9 else None) if b is not None else None
    return None


def py_sector(r):
    pos, year = r["P6430"], r["year"]
    if r["RAMA2D_R4"] is not None and str(r["RAMA2D_R4"]) in ("84", "99"):
        return 1
    if eq(pos, 6, 8):
        return 0
    if eq(pos, 2):
        return 1
    if eq(pos, 1, 7):
        return by_answers(r["P3045S1"], r["P3046"], size(r["P3069"]))
    if eq(pos, 4, 5) and eq(r["P6765"], 1, 2, 3, 4, 5, 6, 8):
        return by_answers(r["P3065"], r["P3066"], proxy(r))
    if eq(pos, 4, 5) and eq(r["P6765"], 7):
        p3067, s1, s2, p6775, p3068 = r["P3067"], r["P3067S1"], r["P3067S2"], r["P6775"], r["P3068"]
        if eq(p3067, 1) and eq(s1, 1):
            if s2 is None:  # no registration year: not shown to be registered in time
                return 0
            return 1 if s2 >= year - 1 else 0
        if eq(p3067, 2) and eq(p6775, 1):
            return 1 if eq(p3068, 1) else (0 if eq(p3068, 2, 3, 9) else None)
        if eq(p3067, 1) and eq(s1, 2):
            return {1: 1, 2: 0, 3: skilled(r["OFICIO_C8"]), 9: proxy(r)}.get(p6775)
        if eq(p3067, 2):
            return {2: 0, 3: skilled(r["OFICIO_C8"]), 9: proxy(r)}.get(p6775)
    return None


def py_health(r):
    wage = eq(r["P6430"], 1, 3, 7)
    regime = eq(r["P6100"], 1, 2) and eq(r["P6110"], 1, 2, 4)
    unknown = eq(r["P6450"], 2) and (eq(r["P6100"], 9) or eq(r["P6110"], 9))
    return 1 if wage and (regime or unknown) else 0


def py_pension(r):
    wage = eq(r["P6430"], 1, 3, 7)
    ok = eq(r["P6920"], 3) or (eq(r["P6920"], 1) and eq(r["P6930"], 1, 2, 3) and eq(r["P6940"], 1, 3))
    return 1 if wage and ok else 0


def py_employment(r):
    pos = r["P6430"]
    if eq(pos, 2):
        return 1
    if eq(pos, 4, 5):
        return py_sector(r)
    if eq(pos, 1, 3, 7):
        public = r["RAMA2D_R4"] is not None and str(r["RAMA2D_R4"]) in ("84", "99")
        return 1 if (py_health(r) == 1 and py_pension(r) == 1) or public else 0
    return 0


INT_COLS = [c for c in FORMALITY_INPUTS if c != "OFICIO_C8"]
SCHEMA = T.StructType([T.StructField("year", T.IntegerType())]
                      + [T.StructField(c, T.IntegerType()) for c in INT_COLS]
                      + [T.StructField("OFICIO_C8", T.StringType())])


def rows():
    """All position x business-answer combinations, plus random fills with nulls and odd codes."""
    rng = random.Random(11)
    choices = {c: [None, 1, 2, 3, 9, 0, 7] for c in INT_COLS}
    choices["P3069"] = [None, 1, 3, 4, 10]
    choices["P3067S2"] = [None, 2019, 2021, 2022, 2024]
    choices["RAMA2D_R4"] = [None, 84, 99, 10, 47]
    occupations = [None, "", "XX", "0110", "2011", "2111", "9111", "SIN CLASIFICAR texto libre"]
    out = []
    core = itertools.product([None, 1, 2, 3, 4, 5, 6, 7, 8, 9], [None, 1, 7], [None, 1, 2], [None, 1, 2],
                             [None, 1, 2, 3, 9])
    for pos, p6765, p3067, s1, p6775 in core:
        for _ in range(3):
            r = {c: rng.choice(v) for c, v in choices.items()}
            r.update(P6430=pos, P6765=p6765, P3067=p3067, P3067S1=s1, P6775=p6775,
                     OFICIO_C8=rng.choice(occupations), year=rng.choice([2022, 2023, 2025]))
            out.append(r)
    return out


def test_truth_table(spark):
    data = rows()
    df = spark.createDataFrame([tuple(r[f.name] for f in SCHEMA.fields) for r in data], SCHEMA)
    got = df.select(formal_sector("year").alias("s"), health_cover().alias("h"), pension_cover().alias("p"),
                    formal_employment("year").alias("e"), *SCHEMA.fieldNames()).collect()
    assert len(got) == len(data)
    for g in got:
        r = g.asDict()
        assert g.s == py_sector(r), r
        assert g.h == py_health(r), r
        assert g.p == py_pension(r), r
        assert g.e == py_employment(r), r


def test_rule_choice_by_columns(spark):
    full = spark.createDataFrame([], SCHEMA)
    assert formality_rule(full)[1] == "full"
    assert formality_rule(full.drop("P6100").withColumn("P6090", full["P3046"]))[1] == "affiliation"
    assert formality_rule(full.drop("P6100"))[1] == "unknown"
    assert formality_rule(full.withColumn("formal_employment", full["P3046"]))[1] == "given"
