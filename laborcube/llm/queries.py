"""Text-corpus jobs over a folder of tables, one function of ``(spark, folder)`` each.

A folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html) and ``conversations`` (conv_id,
turn, role, text) as Parquet. Tokenizer files are read from the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from laborcube.llm import (exact_dedup, html_text, neighbours, packing, pii, prefix_trie, quality, sharding, simhash, toxicity, unigram_counts,
                           whitening, word_bpe)
from laborcube.llm.tables import crc_fold
from laborcube.session import read_table


def tokenizer_definition(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The JSON text of a tokenizer file; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def scored_pieces(name: str = "piece_bpe_32k.model", folder: str | None = None) -> list[tuple[str, float]]:
    """Text pieces and their stored scores of a sentencepiece file."""
    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal size, equal texts together."""
    placed = sharding.shard_rows(read_table(spark, folder, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays for its text."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and revealing terms of every document, as counts, a digest and spans."""
    found = pii.personal_data(read_table(spark, folder, "documents"))
    ranks = F.transform("base", lambda b: b["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, rank))).cast("long").alias(f"n_{kind}")
              for rank, kind in enumerate(pii.PATTERNS)]
    no_terms = F.array().cast("array<struct<start:int,kind:string,end:int>>")
    return found.select("doc_id", *counts, F.sha2(pii.span_list(pii.all_spans("base", no_terms)), 256).alias("base_sha256"),
                        pii.span_list(pii.all_spans("base", "terms")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("id") % 20 == 0, k=20)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = crc_fold("doc_id", 3) == 1
    model = quality.fit(docs, read_table(spark, folder, "labels"), usable=~held_out)
    return quality.score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                             (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.SubwordModel:
    """The toxicity model, trained without the quarter of the ids that is held out."""
    return toxicity.fit(docs, labels.where(crc_fold("doc_id", 4) != 2))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is held out from training."""
    docs = read_table(spark, folder, "documents")
    model = toxicity_model(docs, read_table(spark, folder, "labels"))
    return toxicity.score(docs, model).select("doc_id", (crc_fold("doc_id", 4) == 2).alias("held_out"), "score",
                                              (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints over four-word runs differ in at most four bits."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), words=4, distance=4)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_definition())


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded: token count and digests of ids and text."""
    return word_bpe.encoding_digests(read_table(spark, folder, "documents"), tokenizer_definition())


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    return unigram_counts.token_counts(read_table(spark, folder, "documents"), scored_pieces())


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's first four whitened components."""
    vectors = whitening.grid_vectors(read_table(spark, folder, "embeddings"))
    return whitening.whitened(vectors, whitening.fit(vectors, components=4))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page as plain text."""
    pages = read_table(spark, folder, "pages")
    return html_text.extracted(pages, html_text.fit(pages))


def shared_openings(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct opening of the conversations, each of which branches off the first one of its block of 100 ids."""
    turns = prefix_trie.ordered_turns(read_table(spark, folder, "conversations"))
    return prefix_trie.prefix_trie(prefix_trie.branched(turns, block=100, openings=6))
