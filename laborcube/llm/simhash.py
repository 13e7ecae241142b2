"""Near-duplicate detection with 64-bit similarity fingerprints.

Each text is reduced to one fingerprint; texts whose fingerprints differ in few bits are linked.
To find all pairs within ``2k`` bits, the fingerprint is cut into ``k + 1`` segments: if every
segment differed in two bits or more, the total would exceed ``2k``, so one segment differs in at
most one bit. Every segment is therefore indexed once per bit with that bit left open; two
segments at most one bit apart share such a variant, an equality join brings them together, and
the whole fingerprints are compared at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborcube.llm.components import components
from laborcube.llm.tables import shuffled, text_or_empty, written

BITS = 64
HASH_SEED = 42


def fingerprint(text: bytes, words: int = 4) -> int:
    """Similarity fingerprint of a UTF-8 text as a signed 64-bit number.

    ASCII letters are lower-cased and every run of ``words`` words is hashed; a fingerprint bit
    is set if it is set in over half the hashes. A shorter text is hashed whole; a text without
    words gives 0.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    joined = memoryview(b" ".join(parts))
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[: max(1, len(parts) - words + 1)].tolist()
    stops = (ends[min(words, len(parts)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], HASH_SEED) for i, j in zip(starts, stops)), np.uint64, len(starts))
    majority = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        octets = hashes[at: at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        majority += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(majority * 2 > len(hashes)).view(">i8")[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = [fingerprint(text.as_py(), words) for text in batch.column("body")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (signed 64-bit) of every document's whole text."""
    bodies = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().cast("binary").alias("body"))
    return bodies.mapInArrow(partial(_fingerprint_batches, words=words), "doc_id long, fingerprint long")


def _segments(distance: int) -> list[tuple[int, int]]:
    """(first bit, number of bits) of the segments for a maximum distance."""
    count = distance // 2 + 1
    edges = [BITS * i // count for i in range(count + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _first_shared_bit(differing: Column, distance: int) -> Column:
    """The open bit of the first variant that two fingerprints share: each pair is met once."""
    found = F.lit(None).cast("int")
    for low, width in reversed(_segments(distance)):
        part = F.shiftrightunsigned(differing, low).bitwiseAND(F.lit((1 << width) - 1))
        ones = F.bit_count(part)
        bit = F.lit(low) + F.bit_count(part - 1)
        found = F.when(ones == 0, F.lit(low)).when(ones == 1, bit).otherwise(found)
    return found


def close_pairs(prints: DataFrame, distance: int = 4) -> DataFrame:
    """All pairs (``a``, ``b``) of nodes whose fingerprints differ in at most ``distance`` bits.

    ``prints`` has one row per different ``fingerprint`` with its ``node`` number.
    """
    variants = []
    for low, width in _segments(distance):
        part = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << width) - 1))
        variants += [F.struct(F.lit(low + i).alias("open"), part.bitwiseAND(F.lit(~(1 << i))).alias("rest")) for i in range(width)]
    indexed = prints.select("node", "fingerprint", F.explode(F.array(*variants)).alias("variant"))
    indexed = indexed.select("node", "fingerprint", "variant.open", "variant.rest")
    left, right = indexed.alias("l"), shuffled(indexed.alias("r"))
    differing = F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))
    return left.join(right, (F.col("l.open") == F.col("r.open")) & (F.col("l.rest") == F.col("r.rest"))
                     & (F.col("l.node") < F.col("r.node")) & (F.bit_count(differing) <= distance)
                     & (F.col("l.open") == _first_shared_bit(differing, distance))
                     ).select(F.col("l.node").alias("a"), F.col("r.node").alias("b"))


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Group documents that are linked, directly or through others, by close fingerprints.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` of the group. Texts without words (null, empty or
    blank) have fingerprint zero and are linked like any other. Documents with one fingerprint
    are represented by their smallest id while links are searched, so copies cost nothing. A row
    with a null ``doc_id`` gets its group's smallest id but links nothing by itself. Other
    columns are ignored.
    """
    prints = written(fingerprints(docs, words), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    grouped = components(close_pairs(nodes.where("node is not null"), distance))
    named = nodes.join(shuffled(grouped), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(shuffled(named), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), BITS // 4, "0").alias("fingerprint"), "component_id")
