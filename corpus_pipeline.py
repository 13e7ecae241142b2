"""Turns a crawl into packed training sequences, one stage after another.

Toxic documents go first, then exact and near copies, then personal data; what is left is
tokenised and packed. Each stage reads what its predecessor kept. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborcube.llm import exact_dedup, packing, pii, simhash, toxicity
from laborcube.llm.queries import tokenizer_definition, toxicity_model
from laborcube.llm.tables import shuffled, written
from laborcube.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score under 0.3 for toxicity."""
    return toxicity.below(docs, toxicity_model(docs, read_table(spark, sf_dir, "labels")), 0.3)


def one_of_each(docs: DataFrame, grouped: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` of each group; a null id only if there is no other.

    ``grouped`` gets the texts with a number of their row as ``doc_id`` and returns that number and
    its ``group`` for rows of groups with several members. So repeated and null ids do no harm.
    """
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "rows")
    groups = grouped(rows.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text"))).select(F.col("doc_id").alias("row"), "group")
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("id"), "row")
    members = written(groups.join(shuffled(rows.select("row", order.alias("order"))), "row"), "members")
    kept = members.groupBy("group").agg(F.min("order").alias("first")).select("first.row")
    return rows.join(shuffled(members.join(shuffled(kept), "row", "left_anti").select("row")), "row", "left_anti").select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return one_of_each(docs, lambda texts: exact_dedup.exact_duplicates(texts).where("group_size > 1").withColumnRenamed("keep_id", "group"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    def grouped(texts: DataFrame) -> DataFrame:
        found = written(simhash.near_duplicates(texts, words=4, distance=4).select("doc_id", F.col("component_id").alias("group")), "near-copies")
        return found.join(shuffled(found.where("doc_id > group").select("group").distinct()), "group", "left_semi")
    return one_of_each(docs, grouped)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take personal data and the terms that reveal it out of the texts."""
    return pii.sanitised(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_definition())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
