"""The prefix tree of a set of conversations: which turns they share from the start.

Shared openings are stored and processed once when conversations are trained on or cached together;
``saved_tokens`` says how much that spares. A conversation becomes a path of 16-byte turn digests.
Paths are range-partitioned and sorted, so that all conversations below a node lie next to each other:

1. A shard closes every node that lies wholly inside it, in one pass that keeps one path open.
2. Only nodes on a shard's first or last path, its splitters, can go on in another shard. They form a
   skeleton of at most two paths a shard. Their partial counts are added up by node.
3. The finished skeleton is broadcast, to name the parents of the nodes right below it.

Conversations are ordered by path and id, so a conversation that a third of all ids repeat is split
over many shards like any other rows.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborcube.llm.tables import text_or_empty, written

DIGEST = 16
IDS_A_CHUNK = 50_000
ROWS_A_BATCH = 10_000
BROADCAST_NODES = 200_000
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODE, PART, ENDS = 0, 1, 2
_PIECES = ("kind int, node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
           "n_children long, n_leaves long, saved_tokens long, size long, ends string")
_FIELDS = [pa.field(n, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}[t])
           for n, t in (c.split() for c in _PIECES.split(", "))]


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` by turn number, null first, each as a digest and a length.

    Turns with equal numbers are ordered by digest. A null role or text counts as empty.
    """
    role, text = text_or_empty("role"), text_or_empty("text")
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * DIGEST)
    turns = conversations.select("conv_id", F.struct(F.col("turn"), digest.alias("digest"), F.length(text).alias("size")).alias("t"))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))


def branched(turns: DataFrame, block: int = 100, openings: int = 6) -> DataFrame:
    """Let conversations branch off the first one of their block of ids.

    A conversation's id decides how many of its first turns, fewer than ``openings``, are replaced by as
    many of the block's first conversation. Without that conversation they are only dropped.
    """
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % openings).cast("int")
    firsts = turns.where(F.col("conv_id") % block == 0).select(
        F.col("conv_id").alias("first_id"), F.slice("turns", 1, openings - 1).alias("opening"))
    joined = turns.join(firsts, F.col("conv_id") - F.col("conv_id") % block == F.col("first_id"), "left")
    none = F.slice("turns", 1, 0)
    rebuilt = F.concat(F.slice(F.coalesce("opening", none), F.lit(1), taken), F.slice("turns", taken + 1, F.size("turns")))
    return joined.select("conv_id", rebuilt.alias("turns"))


class _Node:
    """An open node: what is known of the conversations below it so far."""

    __slots__ = ("digest", "size", "key", "least", "convs", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, digest: bytes, size: int, key: bytes | None):
        self.digest, self.size, self.key = digest, size, key  # the key is set on splitter paths only
        self.least, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends, self.waiting = array("q"), []

    def add(self, least: int, convs: int, leaves: int, saved: int) -> None:
        self.least = least if self.least is None else min(self.least, least)
        self.convs, self.leaves, self.saved = self.convs + convs, self.leaves + leaves, self.saved + saved


def _key(parent: bytes, digest: bytes) -> bytes:
    return hashlib.sha256(parent + digest).digest()[:DIGEST]


def _id_text(ids) -> str:
    return ",".join(map(str, ids))


def _closed(stack: list[_Node], rows: list[tuple]) -> None:
    """Take the deepest open node off the stack and hand its counts to its parent."""
    node, depth = stack.pop(), len(stack)
    parent = stack[-1] if stack else None
    if node.ends:
        node.add(node.ends[0], len(node.ends), 0, 0)
    if node.key is not None:  # it may go on in another shard: what only the whole node has is added later
        above = parent.key if parent else None
        rows.append((PART, node.key, above, node.least, depth, None, node.convs, node.children, node.leaves, node.saved, node.size, None))
        rows.extend((ENDS, node.key, None, node.ends[i], *[None] * 7, _id_text(node.ends[i:i + IDS_A_CHUNK]))
                    for i in range(0, len(node.ends), IDS_A_CHUNK))
        rows.extend((NODE, None, node.key, *child) for child in node.waiting)
        if parent:
            parent.add(node.least, node.convs, 0, 0)
        return
    leaves, saved = node.leaves or 1, node.saved + (node.convs - 1) * node.size
    rows.extend((NODE, None, None, *child[:2], node.least, *child[3:]) for child in node.waiting)
    ends = hashlib.sha256(_id_text(node.ends).encode()).hexdigest()
    row = (node.least, depth, None, node.convs, node.children, leaves, saved, None, ends)
    if parent.key is None:
        parent.waiting.append(row)  # until the parent's smallest member is known
    else:
        rows.append((NODE, None, parent.key, *row))
    parent.add(node.least, node.convs, leaves, saved)
    parent.children += 1


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _FIELDS)], schema=pa.schema(_FIELDS))


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one sorted shard: finished ones, and parts of those on its first and last path."""
    stack: list[_Node] = []
    rows: list[tuple] = []
    before = b""
    for batch in batches:
        for conv, path, sizes in zip(*[batch.column(i).to_pylist() for i in range(3)]):
            first = not stack
            if first:
                stack.append(_Node(b"", 0, b""))
            shared, end = 0, min(len(before), len(path))
            while shared < end and before[shared:shared + DIGEST] == path[shared:shared + DIGEST]:
                shared += DIGEST
            while (len(stack) - 1) * DIGEST > shared:
                _closed(stack, rows)
            for at in range(shared, len(path), DIGEST):
                digest = path[at:at + DIGEST]
                stack.append(_Node(digest, sizes[at // DIGEST], _key(stack[-1].key, digest) if first else None))
            stack[-1].ends.append(conv)
            before = path
            if len(rows) >= ROWS_A_BATCH:
                yield _batch(rows)
                rows = []
    for above, node in zip(stack, stack[1:]):
        node.key = _key(above.key, node.digest)
    while stack:
        _closed(stack, rows)
    if rows:
        yield _batch(rows)


def _with_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add what skeleton nodes have below them in the skeleton; the deepest come first."""
    below: dict[bytes, list[int]] = {}
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            children, leaves, saved = below.pop(row["node"], (0, 0, 0))
            row["n_children"] += children
            row["n_leaves"] = row["n_leaves"] + leaves or 1
            row["saved_tokens"] += saved + (row["n_convs"] - 1) * row["size"]
            if row["depth"]:
                above = below.setdefault(row["parent"], [0, 0, 0])
                above[0] += 1
                above[1] += row["n_leaves"]
                above[2] += row["saved_tokens"]
        yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's id texts, which come in order; one text is held at a time."""
    schema = pa.schema([("node", pa.binary()), ("ends", pa.string())])
    node, digest = None, None
    for batch in batches:
        for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key != node:
                if digest:
                    yield pa.RecordBatch.from_pylist([{"node": node, "ends": digest.hexdigest()}], schema=schema)
                node, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
    if digest:
        yield pa.RecordBatch.from_pylist([{"node": node, "ends": digest.hexdigest()}], schema=schema)


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per distinct opening of the conversations, from the empty one at ``depth`` 0.

    ``turns`` has unique ``conv_id`` and the list of ``turns`` as :func:`ordered_turns` gives them; a list may
    be empty. ``conv_id`` is the smallest member, ``parent_conv_id`` that of the node above.
    ``saved_tokens`` sums (members - 1) x length of the last text over the subtree, and ``ends_sha256`` is the
    digest of the ids that end at the node. Without conversations there is no row.
    """
    digests = F.transform("turns", lambda t: t["digest"])
    paths = written(turns.select("conv_id", F.unhex(F.array_join(digests, "")).alias("path"),
                                 F.transform("turns", lambda t: t["size"]).alias("sizes")), "paths")
    shards = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    pieces = written(shards.select("conv_id", "path", "sizes").mapInArrow(_shard_nodes, _PIECES), "trie-pieces")

    merged = pieces.where(F.col("kind") == PART).groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.max("size").alias("size"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    skeleton = written(merged.repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(_with_subtrees, merged.schema), "skeleton")
    ends = (pieces.where(F.col("kind") == ENDS).select("node", "ends", "conv_id").repartition("node")
            .sortWithinPartitions("node", "conv_id").select("node", "ends").mapInArrow(_end_digests, "node binary, ends string"))

    parents = skeleton.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    if parents.count() <= BROADCAST_NODES:
        parents = F.broadcast(parents)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inside = pieces.where((F.col("kind") == NODE) & F.col("parent").isNull()).withColumn("ends_sha256", F.col("ends"))
    below = (pieces.where((F.col("kind") == NODE) & F.col("parent").isNotNull()).join(parents, "parent")
             .withColumn("parent_conv_id", F.col("above")).withColumn("ends_sha256", F.col("ends")))
    spine = (skeleton.join(parents, "parent", "left").join(ends, "node", "left")
             .withColumn("parent_conv_id", F.col("above")).withColumn("ends_sha256", F.coalesce("ends", F.lit(NO_ENDS))))
    return inside.select(columns).unionByName(below.select(columns)).unionByName(spine.select(columns))
