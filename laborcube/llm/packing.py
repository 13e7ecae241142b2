"""Packing examples into training sequences of fixed length.

A sequence has three limits at once: tokens, segments (pieces of different examples, each of which
costs attention bookkeeping) and loss-bearing tokens. One sequence is filled at a time: of the
examples that still fit, the one whose demand has the largest dot product with the remaining room
goes in, so scarce room weighs less than plentiful room. Where cutting is allowed, the last gap of a
sequence takes the head of the next example.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from laborcube.llm.tables import text_or_empty
from laborcube.llm.word_bpe import text_units

#: Above this many remembered words, a worker keeps only those of its current texts.
REMEMBERED_WORDS = 300_000
#: Words encoded in one call.
TOGETHER = 500
#: Examples packed together; a task packs its rows window by window.
WINDOW = 1024
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack(tokens: Sequence[int], loss: Sequence[int], limits: tuple[int, int, int], cut: bool = False) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of (example, start, length).

    ``limits`` are tokens, segments and loss-bearing tokens per sequence. ``loss`` counts each
    example's loss-bearing tokens, which stand at its end (the answer after the prompt). Without
    ``cut``, an example beyond a limit gets a sequence of its own; with it, examples are cut where
    a sequence is full.
    """
    size, segments, bearing = limits
    left = np.array([tokens, loss], float).reshape(2, -1)
    scale = np.array([size, bearing], float)
    share = left / scale[:, None]
    begun = [0] * left.shape[1]
    waiting = int((left[0] > 0).sum())
    packed = []
    while waiting:
        room, sequence = scale.copy(), []
        while waiting and len(sequence) < segments and room[0] > 0:
            fits = (left[0] > 0) & (left[0] <= room[0]) & (left[1] <= room[1])
            match = np.where(fits, (room / scale) @ share, -1.0)
            item = int(match.argmax())
            if match[item] < 0:  # nothing fits whole
                if sequence and not cut:
                    break
                item = int(left[0].argmax())
            prompt = left[0, item] - left[1, item]
            take = left[0, item] if match[item] >= 0 or not cut else min(room[0], prompt + room[1])
            if take <= 0:
                break
            used = np.array([take, max(0.0, take - prompt)])
            sequence.append((item, begun[item], int(take)))
            begun[item] += int(take)
            room -= used
            left[:, item] -= used
            share[:, item] = left[:, item] / scale
            waiting -= left[0, item] <= 0
        packed.append(sequence)
    return packed


def powers_of_two(sequence: list[tuple[int, int, int]], size: int) -> list[list[tuple[int, int, int]]]:
    """Cut a sequence shorter than ``size`` into sequences whose lengths are powers of two.

    Such lengths run unpadded in buckets of their own.
    """
    total = sum(length for _, _, length in sequence)
    if total >= size:
        return [sequence]
    pieces, cuts = list(reversed(sequence)), []
    for bit in reversed(range(total.bit_length())):
        if total >> bit & 1:
            room, part = 1 << bit, []
            while room:
                item, start, length = pieces.pop()
                part.append((item, start, min(room, length)))
                if length > room:
                    pieces.append((item, start + room, length - room))
                room -= part[-1][2]
            cuts.append(part)
    return cuts


class TextTokens:
    """Token ids of whole texts as 32-bit numbers, remembered per word.

    ``definition`` is the JSON text of a word-level byte-pair tokenizer, see :func:`text_units`.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.memory: dict[str | bytes, bytes] = {}

    def _encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        return (np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def _remember(self, units: set[str | bytes]) -> None:
        """Encode new units: words a few hundred at a time, cut again at the tokens that end a word."""
        words = [u for u in units if isinstance(u, str)]
        for at in range(0, len(words), TOGETHER):
            some = words[at: at + TOGETHER]
            (ids,) = self._encode([" ".join(some)])
            raw, stops = ids.tobytes(), ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
            self.memory.update((w, raw[i:j]) for w, i, j in zip(some, [0, *stops], stops))
        chunks = [u for u in units if isinstance(u, bytes)]
        for at in range(0, len(chunks), TOGETHER):
            some = chunks[at: at + TOGETHER]
            self.memory.update((c, ids.tobytes()) for c, ids in zip(some, self._encode([c.decode() for c in some])))

    def __call__(self, texts: Sequence[str]) -> list[bytes]:
        split = [text_units(text) for text in texts]
        current = set().union(*split)
        if len(self.memory) > REMEMBERED_WORDS:
            self.memory = {u: self.memory[u] for u in current if u in self.memory}
        self._remember({u for u in current if u not in self.memory})
        return [b"".join(map(self.memory.__getitem__, units)) for units in split]

    def count_known(self, part: str) -> int:
        """Number of tokens of some lines of a text just encoded."""
        return sum(len(self.memory[unit]) for unit in text_units(part)) // 4


@lru_cache(1)
def text_tokens(definition: str) -> TextTokens:
    """The encoder of a worker process, which remembers words from one task to the next."""
    return TextTokens(definition)


def first_line(text: str) -> str:
    """What stands before the first line break; nothing in a text of one line."""
    return text[:max(text.find("\n"), 0)]


def _packed_batches(batches: Iterator[pa.RecordBatch], definition: str, end: int, limits: tuple[int, int, int]) -> Iterator[pa.RecordBatch]:
    encode, size = text_tokens(definition), limits[0]
    sequence_id = TaskContext.get().partitionId() << 33
    mark = end.to_bytes(4, "little")
    for batch in batches:
        for at in range(0, len(batch), WINDOW):
            window = batch.slice(at, WINDOW)
            texts = window.column("body").to_pylist()
            bodies = [ids + mark for ids in encode(texts)]
            context = np.array([encode.count_known(first_line(text)) for text in texts])
            names = window.column("doc_id").to_pylist()
            lengths = np.array([len(b) // 4 for b in bodies])
            whole = lengths // size * size
            sequences = [[(i, start, size)] for i in np.flatnonzero(whole).tolist() for start in range(0, int(whole[i]), size)]
            rest = pack(lengths - whole, lengths - np.maximum(whole, context), limits, cut=True)
            for sequence in rest:
                sequences += powers_of_two([(i, int(whole[i]) + start, n) for i, start, n in sequence], size)
            rows = []
            for sequence in sequences:
                offset = 0
                for i, start, n in sequence:
                    rows.append((names[i], start, n, zlib.crc32(bodies[i][4 * start: 4 * (start + n)]), int(lengths[i]), sequence_id, offset))
                    offset += n
                sequence_id += 1
            columns = [pa.array(values, pa.int64()) for values in zip(*rows)]
            yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in PIECE.split(", ")])


def pack_documents(docs: DataFrame, definition: str, end: int = 1, size: int = 2048, segments: int = 256) -> DataFrame:
    """Tokenise every whole text, append the id ``end``, and pack all tokens into sequences.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in the document's ids,
    ``ids_crc32`` of those ids, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Full
    sequences have ``size`` tokens; what a window leaves over is cut at powers of two. The first of
    several lines is context: it takes room but bears no loss. A null or empty text is the single id
    ``end``; a repeated row is packed again; an empty table gives no rows. Rows are packed where they
    are read, so nothing is shuffled. Other columns are ignored.
    """
    bodies = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("body"))
    return bodies.mapInArrow(partial(_packed_batches, definition=definition, end=end, limits=(size, segments, size)), PIECE)


def _example_batches(batches: Iterator[pa.RecordBatch], limits: tuple[int, int, int]) -> Iterator[pa.RecordBatch]:
    sequence_id = TaskContext.get().partitionId() << 33
    for batch in batches:
        for at in range(0, len(batch), WINDOW):
            window = batch.slice(at, WINDOW)
            names = window.column("example_id").to_pylist()
            tokens, loss = (window.column(c).fill_null(0).to_numpy(zero_copy_only=False) for c in ("tokens", "loss_tokens"))
            rows = []
            for sequence in pack(tokens, np.minimum(tokens, loss), limits):
                offsets = np.cumsum([0, *(n for _, _, n in sequence)]).tolist()
                rows += [(names[i], n, sequence_id, offset) for (i, _, n), offset in zip(sequence, offsets)]
                sequence_id += 1
            columns = [pa.array([r[c] for r in rows], pa.int64()) for c in range(4)]
            yield pa.RecordBatch.from_arrays(columns, ["example_id", "length", "sequence_id", "offset"])


def pack_examples(examples: DataFrame, size: int = 2048, segments: int = 16, loss_tokens: int = 1536) -> DataFrame:
    """Pack instruction examples whole, under all three limits.

    ``examples`` has ``example_id``, ``tokens`` and ``loss_tokens`` (null: 0). Returns
    ``example_id``, ``length``, ``sequence_id`` and ``offset``; examples without tokens have no row,
    one beyond a limit gets a sequence of its own.
    """
    counts = examples.select(*[F.col(c).cast("long").alias(c) for c in ("example_id", "tokens", "loss_tokens")])
    return counts.mapInArrow(partial(_example_batches, limits=(size, segments, loss_tokens)),
                             "example_id long, length long, sequence_id long, offset long")
