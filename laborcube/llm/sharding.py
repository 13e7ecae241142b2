"""Balanced shards by vector bin packing.

Every shard should carry the same bytes, tokens and rows, because storage, training time and file
handling each follow another of the three. Rows with equal texts form a group that stays together.
Groups are placed one by one, largest first, into the shard whose remaining capacity has the
largest dot product with the group's demand.

The table of things to place has a bounded size at any scale: small groups are joined into a fixed
number of cells by hash, and only groups above a fixed share of a shard stand alone, of which there
can be only so many.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborcube.llm.tables import text_or_empty, written

MEASURES = ("bytes", "tokens", "rows")
#: Weight of each measure in the dot product: shards are to match in bytes first.
WEIGHTS = np.array([10.0, 1.0, 1.0])


def place(demands: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each demand vector, placed by the largest dot product with remaining capacity."""
    share = demands / np.maximum(demands.sum(axis=0), 1e-12) * shards
    room = np.ones((shards, demands.shape[1]))
    chosen = np.zeros(len(share), np.int64)
    for i in np.lexsort((np.arange(len(share)), -share.max(axis=1))):
        chosen[i] = np.argmax(room @ (share[i] * WEIGHTS))
        room[chosen[i]] -= share[i]
    return chosen


def _assign(cells: pd.DataFrame, shards: int) -> pd.DataFrame:
    """Shard and first slot of every cell. Cells of one group stay together unless the group
    exceeds a shard; then runs of its cells, each well under a shard, are placed separately."""
    if cells.empty:
        return cells.assign(shard=[], first_slot=[])
    cells = cells.sort_values(["alone", "key", "cell"], ignore_index=True)
    share = (cells[list(MEASURES)] / cells[list(MEASURES)].sum().clip(lower=1) * shards).max(axis=1)
    group = (cells[["alone", "key"]].ne(cells[["alone", "key"]].shift()).any(axis=1)).cumsum()
    total = share.groupby(group).transform("sum")
    run = (share.groupby(group).cumsum() // 0.5).where(total > 1, 0)
    item = pd.MultiIndex.from_arrays([group, run]).factorize()[0]
    demands = np.stack([np.bincount(item, cells[m]) for m in MEASURES], axis=1)
    cells["shard"] = place(demands, shards)[item]
    cells["first_slot"] = cells.groupby("shard")["rows"].cumsum() - cells["rows"]
    return cells


def shard_rows(docs: DataFrame, shards: int = 24, cells_per_shard: int = 512) -> DataFrame:
    """Assign every document to one of ``shards`` shards of nearly equal bytes, tokens and rows.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8),
    ``text_crc32``, ``shard`` and ``slot``, the row's gapless place in its shard. Rows with equal
    texts share a shard unless together they exceed one. Null texts count as empty, repeated rows
    and null ids are placed like others, and an empty table gives an empty result. At most about
    ``shards * cells_per_shard`` times eight cells come to Spark's driver, whatever the input.
    """
    text = text_or_empty()
    rows = written(docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.size(F.split(text, r"[\x20\x09-\x0D]+")).cast("long").alias("tokens"), F.xxhash64(text).alias("text_key")), "sizes")
    measures = [F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    total = rows.agg(*measures).first()
    grain = shards * cells_per_shard
    share = F.greatest(*[F.col(m) * (grain / max(1, total[m] or 0)) for m in MEASURES])
    # The shares of all groups sum to at most three grains: so many groups can stand alone.
    alone = (rows.groupBy("text_key").agg(*measures).withColumn("cells", F.ceil(share)).where("cells > 1").select("text_key", "cells"))
    celled = rows.join(F.broadcast(alone), "text_key", "left").select(
        "doc_id", "size", "text_crc32", "tokens", F.col("cells").isNotNull().alias("alone"),
        F.when(F.col("cells").isNotNull(), F.col("text_key")).otherwise(F.pmod("text_key", F.lit(grain))).alias("key"),
        F.when(F.col("cells").isNotNull(), F.pmod(F.xxhash64("doc_id"), "cells")).otherwise(F.lit(0)).alias("cell"))
    cells = celled.groupBy("alone", "key", "cell").agg(*measures).toPandas()
    plan = docs.sparkSession.createDataFrame(
        _assign(cells, shards)[["alone", "key", "cell", "shard", "first_slot"]], "alone boolean, key long, cell long, shard int, first_slot long")
    within = Window.partitionBy("alone", "key", "cell").orderBy("doc_id", "size")
    return celled.withColumn("place", F.row_number().over(within) - 1).join(F.broadcast(plan), ["alone", "key", "cell"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place")).alias("slot"))
