"""Shards, personal data, scores, neighbours and the pipeline."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from laborcube.llm import neighbours, pii, quality, queries, sharding, toxicity
from laborcube.llm.tables import hashed_share


def test_shards_are_balanced_gapless_and_keep_equal_texts_together(docs_of, odd_texts):
    texts = odd_texts[:5] + [f"text number {i} " * (1 + i % 7) for i in range(600)] + ["same text"] * 20 + ["hot"] * 400
    rows = sharding.shard_rows(docs_of(texts), shards=4).toPandas()
    assert sorted(rows.doc_id) == list(range(len(texts)))
    assert [zlib.crc32((texts[i] or "").encode()) for i in rows.doc_id] == rows.text_crc32.tolist()
    assert all(sorted(part.slot) == list(range(len(part))) for _, part in rows.groupby("shard"))
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() < 1.05 * sizes.mean()
    assert rows[rows.doc_id.between(605, 624)].shard.nunique() == 1
    assert sharding.shard_rows(docs_of(["a"]).limit(0)).count() == 0


#: Made-up addresses and numbers.
PERSONAL = "😀 a@b.c@d.e x@y.z. 1.2.3.4.5.6.7.8 0001.2.3.256 +1 (999) 555-1234 5678 4111-1111 1111 1111"


def test_personal_data_matches_the_plain_patterns(docs_of, odd_texts):
    found = pii.personal_data(docs_of([*odd_texts, PERSONAL]))
    empty = F.array().cast("array<struct<start:int,kind:string,end:int>>")
    rows = {r.doc_id: r.spans for r in found.select("doc_id", pii.span_list(pii.all_spans("base", empty)).alias("spans")).collect()}
    at = {kind: [m.span() for m in re.finditer(pattern, PERSONAL)] for kind, pattern in {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"1\.2\.3\.4|5\.6\.7\.8", "card": "4111-1111 1111 1111"}.items()}
    assert rows[len(odd_texts)].split(",")[:4] == [f"{k}:{s}:{e}" for k in ("email", "ip") for s, e in at[k]]
    assert all(not rows[i] for i in range(len(odd_texts)))


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    """Personal data found by the plain patterns and checked number by number."""
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in re.findall("[0-9]", m[0])]
            twice = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
            good = {"email": True, "ip": kind == "ip" and all(int(part) <= 255 for part in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and sum(twice) % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]
            found += [(m.start(), rank, m.end(), m[0])] * good
    return sorted(found)


def test_all_kinds_equal_the_plain_patterns(docs_of):
    draw = random.Random(4)
    parts = ["+", "@", ".", "-", " ", "(", ")", "1", "0", "25", "7", "é", "b.c", "4111 1111 1111 1111", "4012888888881881", "+44 20 7946 0958", "10.0.0.255", "x@y.zz"]
    texts = ["".join(draw.choices(parts, k=30)) for _ in range(400)]  # made up
    expected = [plain_spans(t) for t in texts]
    assert {rank for spans in expected for _, rank, _, _ in spans} == {0, 1, 2, 3}
    found = docs_of(texts).select("doc_id", pii.base_spans(F.col("text")).alias("spans")).collect()
    assert all([tuple(s) for s in r.spans] == expected[r.doc_id] for r in found)


def test_very_many_addresses_in_one_text(docs_of):
    text = "".join(f"é q{i % 7}@a.io " for i in range(50_000))  # made up
    (spans,) = docs_of([text]).select(pii.base_spans(F.col("text"))).first()
    assert [(s.start, s.end) for s in spans] == [m.span() for m in re.finditer(PLAIN["email"], text)]


def test_a_term_found_only_beside_an_entity_is_removed(docs_of):
    texts = [f"common words here {i}" for i in range(40)] + [f"common words Zanzibarov a{i // 4}@b.org common words" for i in range(4)]
    clean = {r.doc_id: r.text for r in pii.sanitised(docs_of(texts)).collect()}
    assert clean[40] == "common words  [EMAIL] common words" and clean[0] == texts[0]


def test_a_term_beside_an_entity_of_a_single_document_is_taken_out(docs_of):
    texts = [f"common words here {i}" for i in range(40)] + ["common words Zanzibarov a@b.org common words"]  # made up
    clean = {r.doc_id: r.text for r in pii.sanitised(docs_of(texts)).collect()}
    assert clean[40] == "common words [TERM] [EMAIL] common words" and clean[0] == texts[0]


def test_every_mention_of_a_revealing_term_is_taken_out(docs_of):
    filler = "common words " * 800
    texts = ["common words here"] * 40 + [f"Dear Zanzibarov, {filler}a@b.org {filler}yours, ZANZIBAROV. zanzibarov@b.org"]  # made up
    clean = {r.doc_id: r.text for r in pii.sanitised(docs_of(texts)).collect()}
    assert "zanzibarov" not in clean[40].lower() and clean[40].count("common words") == 1600
    assert clean[40].count("[EMAIL]") == 2 and clean[0] == texts[0]


def test_revealing_terms_at_the_start_and_end_of_a_text_are_taken_out(docs_of):
    texts = ["common words here"] * 40 + ["Zanzibarov a@b.org common words", "common words c@d.org Quillington"]  # made up
    clean = {r.doc_id: r.text for r in pii.sanitised(docs_of(texts)).collect()}
    assert clean[40] == "[TERM] [EMAIL] common words" and clean[41] == "common words [EMAIL] [TERM]"


def test_toxicity_reaches_unseen_spellings():
    rng = np.random.default_rng(0)
    plain = [f"w{i}ord" for i in range(200)]
    texts = [" ".join(rng.choice(plain, 40)) + (" grumbleface" if i % 4 == 0 else "") for i in range(400)]
    model = toxicity.train(texts, [int(i % 4 == 0) for i in range(400)])
    clean = " ".join(rng.choice(plain, 40))
    scores = model.scores([clean, clean + " grumbleface", clean + " grumblefaces", ""])
    assert scores[0] < 0.3 < scores[1] and scores[2] > 2 * scores[0] and scores[3] < 0.5


@pytest.fixture(scope="session")
def tables():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.01")


def test_quality_learns_when_every_document_has_a_label(spark, docs_of):
    texts = [f"A plain sentence about subject {i}, written with care." if i % 2 else f"$$ {i} {i} BUY BUY !!! {i}" for i in range(600)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)], "doc_id long, quality int")
    docs = docs_of(texts)
    model = quality.fit(docs, labels, usable=F.lit(True))
    rows = quality.score(docs, model).toPandas()
    assert ((rows.score >= 0.5) == (rows.doc_id % 2 == 1)).mean() > 0.9


def test_a_very_small_share_of_the_ids_is_still_drawn(spark):
    drawn = spark.range(40_000_000).where(hashed_share("id", 5e-7)).count()
    assert 5 <= drawn <= 40
    assert spark.range(100).where(hashed_share("id", 1.5)).count() == 100


def test_quality_on_held_out_documents(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = queries.quality_scores(spark, tables).where("held_out").join(labels, "doc_id").toPandas()
    assert (rows.predicted == rows.quality).mean() > 0.9


def test_neighbours_reach_the_recall_and_leave_out_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[100:130] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (2080, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("id") % 20 == 0, k=10).toPandas()
    asked = range(0, 1500, 20)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    hits = 0
    for i in asked:
        mine = found[found.query_id == i].sort_values("rank")
        assert mine["rank"].tolist() == list(range(1, 11)) and np.allclose(mine.score, scores[i, mine.vec_id])
        hits += (mine.score.to_numpy() >= np.sort(scores[i])[-10] - 1e-9).sum()
    assert set(found.query_id) == set(asked) and hits >= 0.9 * 10 * len(asked)
    assert neighbours.nearest(table.limit(0), F.col("id") % 20 == 0).count() == 0


def test_neighbour_search_gathers_no_growing_table_for_a_broadcast(spark, monkeypatch):
    plans, write = [], neighbours.written

    def kept(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)
    monkeypatch.setattr(neighbours, "written", kept)
    vectors = np.random.default_rng(3).normal(size=(300, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("id") % 20 == 0, k=5)
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert any("SortMergeJoin" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)


@pytest.mark.parametrize("long, times", [([7], 100), (range(0, 2000, 17), 10)])
def test_far_longer_vectors_leave_the_recall(spark, long, times):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(2000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[list(long)] *= times
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("id") % 20 == 0, k=10, beam=48).toPandas()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    best = {i: set(np.argsort(-scores[i])[:10]) for i in range(0, 2000, 20)}
    hits = sum(len(best[i] & set(part.vec_id)) for i, part in found.groupby("query_id"))
    assert hits >= 0.9 * 10 * len(best)
    assert all(7 in set(found[found.query_id == i].vec_id) for i in best if 7 in best[i])


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_dedup_stages_keep_one_row_of_each_text_whatever_the_ids(spark, docs_of, stage):
    a, b, c, d = (" ".join(f"{word}{i}" for i in range(30)) for word in ("red", "blue", "green", "grey"))
    docs = docs_of([a, a, b, b, c, d, a], [5, 5, None, None, 3, 7, 7])
    rows = stage(spark, docs, "").select("doc_id", "text").collect()
    assert sorted((r.text, r.doc_id) for r in rows) == sorted([(a, 5), (b, None), (c, 3), (d, 7)])


def test_pipeline_stages_keep_the_columns_and_drop_copies(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    now = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, tables)
        assert now.columns == docs.columns
    kept = {r.doc_id for r in now.select("doc_id").collect()}
    copies = {r.doc_id for r in queries.exact_duplicates(spark, tables).where("not kept").collect()}
    assert len(kept) > 0.8 * (docs.count() - len(copies)) and now.where("text rlike '[a-z]@[a-z0-9]+[.]example'").count() == 0
