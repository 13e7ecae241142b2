"""Exact deduplication by block naming.

Texts that are equal after white-space normalisation must get one identity, different texts
different ones, without trusting a hash. The text is cut into blocks of fixed size. A block's
*name* is its bucket (a 64-bit number computed from the content) and its place in the sorted
list of the different blocks of that bucket, so two blocks share a name only if they are equal.
Adjacent names are then paired and the pairs named in the same way, level by level, until one
name is left per document. Each level compares all distinct values; only the first one moves
text, once, after repeated blocks have been combined where they were read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborcube.llm.tables import text_or_empty, written


def single_spaced(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``body``: the text with every run of ASCII white space as one space.

    Plain replacements do most of the work; a pattern is only matched on texts with long runs.
    """
    text = text_or_empty()
    for space in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    spaced = docs.select("doc_id", text.alias("body"))
    runs = F.when(F.contains("body", F.lit("  ")), F.regexp_replace("body", "  +", " ")).otherwise(F.col("body"))
    return spaced.select("doc_id", runs.cast("binary").alias("body"))


def with_names(rows: DataFrame, parts: Sequence[str], bucket_bits: int = 64) -> DataFrame:
    """Replace the columns ``parts`` by ``name``: equal for equal values, different otherwise.

    A name is (bucket, place). The place is 0 unless a bucket holds several different values;
    then it is the value's rank among them. ``bucket_bits`` below 64 makes such buckets common.
    """
    bucketed = rows.withColumn("bucket", F.shiftrightunsigned(F.xxhash64(*parts), 64 - bucket_bits))
    values = bucketed.select("bucket", *parts).distinct()
    crowded = values.groupBy("bucket").count().where("count > 1").select("bucket")
    if crowded.isEmpty():
        placed = bucketed.withColumn("place", F.lit(0))
    else:
        order = Window.partitionBy("bucket").orderBy(*parts)
        places = (values.join(crowded, "bucket", "left_semi")
                  .withColumn("place", F.row_number().over(order) - 1).where("place > 0"))
        placed = (bucketed.join(places, ["bucket", *parts], "left")
                  .withColumn("place", F.coalesce("place", F.lit(0))))
    return placed.withColumn("name", F.struct("bucket", "place")).drop("bucket", "place", *parts)


def text_identities(docs: DataFrame, block_bytes: int = 2048, bucket_bits: int = 64) -> DataFrame:
    """One row per document: ``doc_id``, ``text_sha256`` of the normalised text, ``identity``.

    Two rows have the same ``identity`` exactly if their normalised texts are equal. Null counts
    as the empty text, which is a text like any other.
    """
    body = single_spaced(docs)
    width = F.greatest(F.lit(1), F.ceil(F.octet_length("body") / block_bytes)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), width - 1), lambda i: F.substring(F.col("body"), i * block_bytes + 1, F.lit(block_bytes)))
    # The outer form: a plain explode would first filter on the array's size and cut the text twice.
    blocks = (body.select(F.struct("doc_id", F.sha2("body", 256).alias("text_sha256")).alias("doc"),
                          width.alias("width"), cut.alias("blocks"))
              .select("doc", "width", F.posexplode_outer("blocks").alias("pos", "block")))
    level = written(with_names(blocks, ["block"], bucket_bits), "block-names")
    firsts = level.where("pos = 0")
    longest = level.agg(F.max("width")).first()[0] or 1
    short = firsts.where("width = 1").select("doc", F.lit(0).alias("height"), "name")
    done, height = [], 0
    level = level.where("width > 1").distinct()
    while longest > 1:
        height, longest = height + 1, -(-longest // 2)
        # The last block of an odd number has no partner; place -1 is no other value's.
        none = F.struct(F.lit(0).cast("long").alias("bucket"), F.lit(-1).alias("place"))
        pairs = (level.groupBy("doc", F.ceil(F.col("width") / 2).cast("int").alias("width"),
                               F.shiftright("pos", 1).alias("at"))
                 .agg(F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
                      F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), none).alias("right"))
                 .withColumnRenamed("at", "pos"))
        named = written(with_names(pairs, ["left", "right"], bucket_bits), "pair-names")
        done.append(named.where("width = 1").select("doc", F.lit(height).alias("height"), "name"))
        level = named.where("width > 1")
    found = short
    for names in done:
        found = found.unionByName(firsts.where("width > 1").select("doc").join(names, "doc"))
    return found.select("doc.doc_id", "doc.text_sha256", F.struct("height", "name").alias("identity"))


def exact_duplicates(docs: DataFrame, block_bytes: int = 2048, bucket_bits: int = 64) -> DataFrame:
    """Group documents with equal normalised text and keep the smallest id of each group.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. Null and empty texts form one group. Rows that repeat a ``doc_id`` count
    separately and share its decision; a null ``doc_id`` is kept only if its group has no other
    id. An empty table gives an empty result; other columns are ignored.
    """
    texts = written(text_identities(docs, block_bytes, bucket_bits), "identities")
    groups = texts.groupBy("identity").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return texts.join(groups, "identity").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
