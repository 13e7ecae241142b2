import hashlib
import random
import zlib

import pytest

from laborcube.llm import prefix_trie
from laborcube.llm.prefix_trie import branched, ordered_turns

SCHEMA = "conv_id long, turn long, role string, text string, node string, size int"


def brute_force(rows, rebuild=True):
    """Every opening with its members, by plain dictionaries."""
    own = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        own.setdefault(conv, []).append((role or "", text or ""))
    convs = dict(own)
    if rebuild:
        for c, turns in own.items():
            h = zlib.crc32(str(c).encode()) % 6
            convs[c] = own.get(c - c % 100, [])[:h] + turns[h:]
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    found = set()
    for node, ids in members.items():
        below = [m for m in members if m[:len(node)] == node]
        children = {m for m in below if len(m) == len(node) + 1}
        leaves = [m for m in below if not any(len(o) == len(m) + 1 and o[:-1] == m for o in below)]
        ends = ",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(node))
        found.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves),
                   sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m), hashlib.sha256(ends.encode()).hexdigest()))
    return found


def nodes(spark, rows, rebuild=True, partitions=5):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        turns = ordered_turns(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA))
        found = [tuple(r) for r in prefix_trie.prefix_trie(branched(turns) if rebuild else turns).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("partitions", [1, 7])
def test_equals_brute_force(spark, partitions):
    draw = random.Random(4)
    rows = [(c, t, draw.choice(["user", "bot", None]), draw.choice(["", "é😀", "ab", None])) for c in range(0, 330, 3)
            for t in range(draw.randint(1, 7))]
    assert nodes(spark, rows, partitions=partitions) == brute_force(rows)
    assert nodes(spark, rows, rebuild=False, partitions=partitions) == brute_force(rows, rebuild=False)


def test_repeated_conversations_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_A_CHUNK", 7)
    rows = [(c, t, "user", f"turn {t}") for c in range(1, 90) for t in range(3)] + [(200, t, "user", f"turn {t}") for t in range(40)]
    rows += [(300, None, "user", "first"), (300, -1, "user", "second"), (301, 0, None, None)]
    assert nodes(spark, rows, rebuild=False, partitions=9) == brute_force(rows, rebuild=False)


def test_conversations_without_turns_and_none_at_all(spark):
    single = next(c for c in range(1, 100) if zlib.crc32(str(c).encode()) % 6 > 1)
    assert nodes(spark, [(single, 0, "user", "gone")]) == {(single, 0, None, 1, 0, 1, 0, hashlib.sha256(str(single).encode()).hexdigest())}
    assert nodes(spark, []) == set()
