"""Byte-pair encoding of words with word-end symbols, over a trie of the words.

A word's encoding is known from the last token of each of its prefixes: the last token of the
whole word, then that of what stands before it, and so on. A prefix's last token is the one token
ending there that byte-pair merging would leave next to the last token of the rest. So different
words go into one trie and a walk through it computes each shared prefix once.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from laborcube.llm.tables import text_or_empty

#: Above this many remembered words, a task keeps only those of its current texts.
REMEMBERED_WORDS = 200_000
#: Texts whose new words go into one trie.
TOGETHER = 500
#: Letters, digits, punctuation and white space of Latin-1; other chunks are normalised by the tokenizer file's rules.
_LATIN = re.compile(r"[\t-\r -~À-ÖØ-öø-ÿ]*")
_WORDS = re.compile(r"[a-zß-öø-ÿ]+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[^\t-\r a-zß-öø-ÿ0-9]+")
_CHUNKS = re.compile(r"[^\t-\r ]+")
_END = "</w>"
#: In words longer than this, last tokens are found from the left, so that no call goes deep.
_DEEPEST = 200


def text_units(text: str) -> list[str | bytes]:
    """The parts of a text that are encoded by themselves, in order.

    A lower-case Latin word, digit or run of punctuation is a string. Any other chunk between white
    space, which may hold several words or a special token, is given whole as UTF-8 bytes.
    """
    if "<|" not in text and _LATIN.fullmatch(text):
        return _WORDS.findall(text.lower())
    units: list[str | bytes] = []
    for chunk in _CHUNKS.findall(text):
        if "<|" not in chunk and _LATIN.fullmatch(chunk):
            units += _WORDS.findall(chunk.lower())
        else:
            units.append(chunk.encode())
    return units


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte value in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    letters = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}
    return [letters[b] for b in range(256)]


class WordEncoder:
    """Encodes words by a tokenizer definition (the JSON text of its file)."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.ids: dict[str, int] = model["model"]["vocab"]
        self.names = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.longest = max(len(t.removesuffix(_END)) for t in self.ids)
        self.letters = str.maketrans(dict(enumerate(byte_letters())))
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"])
        self.rank: dict[tuple[str, str], int] = {}
        self.halves: dict[str, tuple[str, str]] = {}
        for rank, (left, right) in enumerate(merges):
            self.rank[left, right] = rank
            self.halves.setdefault(left + right, (left, right))
        self.stays = lru_cache(1 << 17)(self._stays)

    def _edge(self, token: str, side: int) -> list[tuple[str, int, float]]:
        """Parts of ``token`` that touch its right (1) or left (0) edge while it is merged, each
        with the rank of the merge that makes it and of the merge that uses it up."""
        parts, used = [], float("inf")
        while token in self.halves:
            made = self.rank[self.halves[token]]
            parts.append((token, made, used))
            token, used = self.halves[token][side], made
        return [*parts, (token, -1, used)]

    def _stays(self, left: str, right: str) -> bool:
        """Whether merging leaves the boundary between two neighbouring tokens alone.

        It does not if some merge across the boundary has its turn while both of its sides exist.
        Of merges with one rank the leftmost goes first.
        """
        for a, a_made, a_used in self._edge(left, 1):
            for b, b_made, b_used in self._edge(right, 0):
                rank = self.rank.get((a, b))
                if rank is not None and a_made < rank < a_used and b_made < rank <= b_used:
                    return False
        return True

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Token ids of each different word (in byte letters), by a walk through their trie.

        ``tails`` holds the last token of each prefix on the path to the current word, once needed.
        """
        found: dict[str, list[int]] = {}
        path = ""
        tails: list[str | None] = []
        for word in sorted(set(words)):
            same = 0
            for known, letter in zip(path, word):
                if known != letter:
                    break
                same += 1
            del tails[same + 1:]
            tails += [None] * (len(word) - len(tails))
            if len(word) > _DEEPEST:
                for end in range(1, len(word)):
                    self._tail(word, end, tails)
            path = word[:-1]
            token = self._last_token(word, len(word), _END, tails)
            tokens, at = [self.ids[token]], len(word) - len(token) + len(_END)
            while at:
                token = self._tail(word, at, tails)
                tokens.append(self.ids[token])
                at -= len(token)
            found[word] = tokens[::-1]
        return found

    def _tail(self, word: str, end: int, tails: list[str | None]) -> str:
        if tails[end] is None:
            tails[end] = self._last_token(word, end, "", tails)
        return tails[end]

    def _last_token(self, word: str, end: int, mark: str, tails: list[str | None]) -> str:
        for start in range(max(0, end - self.longest), end):
            token = word[start:end] + mark
            if token in self.ids and (start == 0 or self.stays(self._tail(word, start, tails), token)):
                return token
        raise ValueError(f"the vocabulary lacks a symbol of {word!r}")

    def in_letters(self, word: str) -> str:
        """The word with each UTF-8 byte as its printable letter."""
        return word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)

    def words_of(self, chunk: str) -> list[str | int]:
        """Words of a text without white space, in byte letters; special tokens as their id."""
        if self.split_special and "<|" in chunk:
            parts = self.split_special.split(chunk)
            if len(parts) > 1:
                return [w for p in parts if p for w in ([self.special[p]] if p in self.special else self.words_of(p))]
        if _LATIN.fullmatch(chunk):
            return list(map(self.in_letters, _WORDS.findall(chunk.lower())))
        plain = self.tokenizer.normalizer.normalize_str(chunk)
        return [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)]

    def encode_units(self, units: Iterable[str | bytes]) -> dict[str | bytes, list[int]]:
        """Token ids of each different part of :func:`text_units`."""
        split = {u: [self.in_letters(u)] if isinstance(u, str) else self.words_of(u.decode()) for u in units}
        known = self.encode_words(w for words in split.values() for w in words if isinstance(w, str))
        return {u: [i for w in words for i in ([w] if isinstance(w, int) else known[w])] for u, words in split.items()}

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens' text, joined by spaces: the file names no decoder of its own."""
        return " ".join(map(self.names.__getitem__, ids))


def _coded_batches(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    encoder = WordEncoder(definition)
    packed: dict[str | bytes, bytes] = {}
    decoded: dict[str | bytes, str] = {}
    for batch in batches:
        for at in range(0, len(batch), TOGETHER):
            part = batch.slice(at, TOGETHER)
            texts = [text_units(body) for body in part.column("body").to_pylist()]
            current = set().union(*texts)
            if len(packed) > REMEMBERED_WORDS:
                packed, decoded = ({u: memory[u] for u in current & memory.keys()} for memory in (packed, decoded))
            for unit, ids in encoder.encode_units(current - packed.keys()).items():
                packed[unit] = struct.pack(f"<{len(ids)}I", *ids)
                decoded[unit] = encoder.decode(ids) + " " if ids else ""
            rows = []
            for units in texts:
                ids = b"".join(map(packed.__getitem__, units))
                text = "".join(map(decoded.__getitem__, units))[:-1]
                rows.append((len(ids) // 4, sha256(ids).hexdigest(), sha256(text.encode()).hexdigest()))
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def encoding_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Encode and decode every whole text; return token counts and digests of both results.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (ids as little-endian 32-bit numbers) and
    ``decoded_sha256`` (UTF-8). A null or empty text has no tokens and decodes to the empty text.
    Repeated rows get equal answers; other columns are ignored.
    """
    bodies = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("body"))
    return bodies.mapInArrow(partial(_coded_batches, definition=definition),
                             "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
