"""Exact and near duplicates against brute force on small tables."""

import hashlib
import random
import re

import pytest
import xxhash

from laborcube.llm.components import components
from laborcube.llm.exact_dedup import exact_duplicates
from laborcube.llm.simhash import fingerprint, near_duplicates


@pytest.mark.parametrize("options", [{}, {"block_bytes": 4096, "bucket_bits": 1}])
def test_exact_duplicates_match_grouping_by_text(docs_of, odd_texts, options):
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in odd_texts]
    rows = {r.doc_id: r for r in exact_duplicates(docs_of(odd_texts), **options).collect()}
    assert len(rows) == len(odd_texts)
    for i, text in enumerate(plain):
        same = [j for j, other in enumerate(plain) if other == text]
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (same[0], len(same), same[0] == i)
        assert rows[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_texts_of_an_odd_number_of_blocks_share_no_name(docs_of):
    texts = [f"{i:04d}" * 3 for i in range(12)] + ["0000" * 3]
    rows = exact_duplicates(docs_of(texts), block_bytes=4, bucket_bits=1).collect()
    assert {r.doc_id: r.keep_id for r in rows} == {i: i % 12 for i in range(13)}


def test_exact_duplicates_of_repeated_rows_null_ids_and_empty_table(docs_of):
    rows = exact_duplicates(docs_of(["a", "a", "b"], [5, 5, None])).collect()
    assert sorted((r.doc_id or 0, r.group_size, r.kept) for r in rows) == [(0, 1, True), (5, 2, True), (5, 2, True)]
    assert exact_duplicates(docs_of(["a"]).limit(0)).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "The quick brown fox JUMPS over it".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(4)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert fingerprint(b" The quick\tbrown fox JUMPS over it\n") % 2 ** 64 == expected
    assert fingerprint(b" \n") == 0


def test_near_duplicates_match_all_pairs(docs_of, odd_texts):
    rng = random.Random(4)
    base = [rng.choice("abcdefghij") * 3 + str(i) for i in range(400)]
    texts = odd_texts + [" ".join(base[:i] + ["changed"] * (i % 3) + base[i:]) for i in range(0, 400, 20)]
    rows = near_duplicates(docs_of(texts)).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    assert prints == {i: fingerprint((t or "").encode()) % 2 ** 64 for i, t in enumerate(texts)}
    component = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            component[i] = min(component[j] for j in prints if bin(prints[i] ^ prints[j]).count("1") <= 4)
    assert {r.doc_id: r.component_id for r in rows} == component
    assert len(set(component.values())) < len(texts) - 10


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 102), (102, 101)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {101: 100, 102: 100}


def test_tables_that_grow_with_the_documents_are_not_broadcast(docs_of):
    plan = near_duplicates(docs_of(["a b c d e", "a b c d e", "f g"]))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
