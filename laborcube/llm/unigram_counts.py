"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each character; dynamic
programming keeps the best score up to there and the number of pieces that reach it. Ties go to
the piece that starts first, as in the tokenizer itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborcube.llm.tables import text_or_empty

REMEMBERED_WORDS = 200_000
SPACE = "▁"
#: An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Counts the tokens of words; unknown characters count as their UTF-8 bytes."""

    def __init__(self, pieces: Sequence[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def count(self, word: str) -> int:
        """Number of tokens of the best segmentation of ``word``."""
        matches = self.automaton.iter(word)
        match = next(matches, None)
        best, tokens = [0.0], [0]
        for end in range(len(word)):
            found = []
            while match and match[0] == end:
                found.append(match[1])
                match = next(matches, None)
            top, number, single = None, 0, False
            for length, score in sorted(found, reverse=True):
                start = end + 1 - length
                single = single or length == 1
                if top is None or best[start] + score > top:
                    top, number = best[start] + score, tokens[start] + 1
            if not single and (top is None or best[end] + self.unknown > top):
                top, number = best[end] + self.unknown, tokens[end] + len(word[end].encode())
            best.append(top)
            tokens.append(number)
        return tokens[-1]


def words_of(text: str) -> list[str]:
    """The text's words, each with the space mark before it; every space starts a word."""
    if not text:
        return []
    marked = text.replace(" ", SPACE).removeprefix(SPACE)
    return marked.split(SPACE)


def _count_batches(batches: Iterator[pa.RecordBatch], pieces: Sequence[tuple[str, float]]) -> Iterator[pa.RecordBatch]:
    counter = UnigramCounter(pieces)
    memory: dict[str, int] = {}
    for batch in batches:
        totals = []
        for text in batch.column("text"):
            words = words_of(text.as_py())
            for word in set(words):
                if word not in memory:
                    memory[word] = counter.count(SPACE + word)
            totals.append(sum(map(memory.__getitem__, words)))
            if len(memory) > REMEMBERED_WORDS:
                memory.clear()
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(totals, pa.int64())], ["doc_id", "n_tokens"])


def token_counts(docs: DataFrame, pieces: Sequence[tuple[str, float]]) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every whole text under the vocabulary ``pieces``.

    ``pieces`` are (text, score) with the space mark in place of spaces. A null or empty text has no
    tokens. Repeated rows get equal counts; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return texts.mapInArrow(partial(_count_batches, pieces=list(pieces)), "doc_id long, n_tokens long")
