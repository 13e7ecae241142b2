"""Written intermediate tables and small column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborcube.session import fresh_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into the session's shared checkpoint folder and read it back.

    Later steps then start from files that every executor sees, so a lost executor costs a
    re-read and never the work before it.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffled(df: DataFrame) -> DataFrame:
    """Mark a table that grows with the input, so that joins shuffle it and never gather it at Spark's driver.

    Written tables are compressed: one that looks small enough to broadcast can take many times its size there.
    """
    return df.hint("merge")


def text_or_empty(column: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def crc_fold(column: str, folds: int) -> Column:
    """A stable fold number of an id: CRC-32 of its decimal text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def hashed_share(column: str, share: float, seed: int = 0) -> Column:
    """True for a pseudo-random ``share`` of the ids, the same ids in every run."""
    if share >= 1:
        return F.lit(True)
    return F.xxhash64(F.lit(seed), F.col(column)) < F.lit(int(share * 2 ** 64) - 2 ** 63)
