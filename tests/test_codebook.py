"""The dictionary's rules on drawn, untidy sheets: each answer is worked out again in plain Python."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from laborcube.operators import codebook as cb
from laborcube.operators.labels import apply_labels

SHEET = "row_order long, " + ", ".join(f"{c} string" for c in cb.TEXT_COLUMNS)
NAME, CODE, LABEL = (cb.TEXT_COLUMNS.index(c) for c in ("nombre_variable", "codigo_categoria", "categoria"))


def drawn_sheet(seed):
    """Made-up rows from few values, so that names, codes and whole rows meet often; some differ in white space only."""
    draw = random.Random(seed)
    choices = {NAME: ["boat", "Boat\t", " BOAT", "tide", " Tide", "", " ", None], CODE: ["", None, "1", "1 ", "01", "x", "X", " 2"],
               LABEL: ["calm", "calm ", "Calm", "rough", None]}
    return [(order, *[draw.choice(choices.get(i, ["", "note", None])) for i in range(len(cb.TEXT_COLUMNS))])
            for order in draw.sample(range(1000), 250)]


def plain_rows(sheet):
    """Trimmed rows without repeats, in the order of the sheet."""
    seen = {}
    for order, *cells in sorted(sheet):
        cells = [c if c is None else c.strip() for c in cells]
        cells[CODE] = cells[CODE] or ""
        if cells[NAME]:
            cells[NAME] = cells[NAME].upper()
            seen.setdefault(tuple(cells), order)
    return [(order, *cells) for cells, order in seen.items()]


def plain_clean(sheet):
    """Of rows that share a name and a code only the first; rows without a code all stay."""
    taken, kept = set(), []
    for row in plain_rows(sheet):
        answer = row[1 + NAME], row[1 + CODE]
        if not answer[1] or answer not in taken:
            kept.append(row)
        taken.add(answer)
    return kept


@pytest.fixture(params=[1, 2, 3])
def drawn(request, spark):
    sheet = drawn_sheet(request.param)
    return sheet, spark.createDataFrame(sheet, SHEET).repartition(3)


def test_clean_dictionary(drawn):
    sheet, table = drawn
    clean = cb.clean_codebook(table)
    assert sorted(map(tuple, clean.collect())) == sorted(plain_clean(sheet))
    assert sorted(map(tuple, cb.clean_codebook(clean).collect())) == sorted(plain_clean(sheet))


def test_answers_given_twice(drawn):
    sheet, table = drawn
    labels = defaultdict(list)
    for row in plain_rows(sheet):
        if row[1 + CODE]:
            labels[row[1 + NAME], row[1 + CODE]].append(row[1 + LABEL])
    expected = {(*answer, len(given), len(set(given) - {None}), given[0]) for answer, given in labels.items() if len(given) > 1}
    with pytest.warns(UserWarning, match=f"{len(expected)} conflicting"):
        assert {tuple(r) for r in cb.codebook_conflicts(table).collect()} == expected


def test_variables_and_counts(drawn):
    sheet, table = drawn
    clean, rows = cb.clean_codebook(table), plain_clean(sheet)
    coded = {r[1 + NAME] for r in rows if r[1 + CODE]}
    assert tuple(cb.codebook_stats(clean).first()) == (len(rows), len({r[1 + NAME] for r in rows}), len(coded))
    first = {}
    for row in rows:
        first.setdefault(row[1 + NAME], dict(zip(cb.TEXT_COLUMNS, row[1:])))
    found = cb.variable_metadata(clean).collect()
    assert len(found) == len(first) and all(r.asDict().items() <= first[r.nombre_variable].items() for r in found)


def test_own_labels_come_before_supplements(drawn, spark):
    sheet, table = drawn
    extra = spark.createDataFrame([("BOAT", "1", "from elsewhere"), ("BOAT", "77", "ferry"), ("PORT", "1", "quay")], "variable string, code string, label string")
    expected = Counter((r[1 + NAME], r[1 + CODE], r[1 + LABEL], "codebook") for r in plain_clean(sheet) if r[1 + CODE])
    expected += Counter([("BOAT", "77", "ferry", "supplement"), ("PORT", "1", "quay", "supplement")])
    assert Counter(map(tuple, cb.label_mappings(cb.clean_codebook(table), extra).collect())) == expected


def test_supplements_cover_each_education_level_and_sector(spark):
    found = defaultdict(dict)
    for variable, code, label in cb.supplementary_labels(spark).collect():
        assert code not in found[variable] and code == str(int(code))
        found[variable][code] = label
    assert Counter(found["P3042"].values()) == {"Sin nivel": 1, "Primaria": 2, "Secundaria": 1, "Media": 2, "Superior": 7, "No sabe": 1}
    assert sorted(found["CLASE"].items()) == [("1", "Urbana"), ("2", "Rural")]
    assert found["RAMA2D_R4"]["2"] == found["RAMA2D_R4"]["3"] != found["RAMA2D_R4"]["41"]


def test_labels_match_the_text_of_a_code(spark):
    pairs = spark.createDataFrame([("berth", "7", "north"), ("berth", "07", "south"), ("flag", "07", "red"), ("flag", "8", None), ("crew", "7", "small")],
                                  "variable string, code string, label string")
    ships = spark.createDataFrame([(7, "07"), (7, "07"), (8, "8"), (None, "7"), (70, None)], "berth int, flag string")
    found = apply_labels(ships, pairs, ["berth", "flag", "crew", "sail"])
    assert found.columns == ["berth", "flag", "berth_label", "flag_label"]
    assert Counter(map(tuple, found.collect())) == {
        (7, "07", "north", "red"): 2, (8, "8", None, None): 1, (None, "7", None, None): 1, (70, None, None, None): 1}


def test_coverage_of_data_columns(spark):
    pairs = spark.createDataFrame([("a", "1", "x", ""), ("a", "2", "y", ""), ("d", "1", "z", "")], "variable string, code string, label string, source string")
    clean = spark.createDataFrame([("a",), ("a",), ("b",), ("z",)], "nombre_variable string")
    columns = ["a", "b", *[f"c{i:02}" for i in range(98)]]
    row = cb.codebook_coverage(columns, pairs, clean).first()
    assert (row.n_columns, row.n_mapped, row.n_unmapped, row.n_dictionary_only, row.coverage) == (100, 1, 99, 1, 0.01)
    assert row.unmapped == sorted(columns)[1:51]
    none = cb.codebook_coverage([], pairs, clean.where(F.lit(False))).first()
    assert (none.coverage, none.unmapped, none.n_dictionary_only) == (0.0, [], 0)
