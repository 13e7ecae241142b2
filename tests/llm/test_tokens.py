"""Encoding, counting and packing against the tokenizer library and exact round trips."""

import os
import random
import zlib
from hashlib import sha256

from tokenizers import Tokenizer, models, pre_tokenizers

from laborcube.llm import packing, unigram_counts, word_bpe
from laborcube.llm.queries import scored_pieces, tokenizer_definition


def library():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found.no_padding()
    found.no_truncation()
    return found


def packed(ids):
    return b"".join(i.to_bytes(4, "little") for i in ids)


def test_encoding_equals_the_library(docs_of, odd_texts):
    tokenizer = library()
    rows = {r.doc_id: r for r in word_bpe.encoding_digests(docs_of(odd_texts), tokenizer_definition()).collect()}
    for i, text in enumerate(odd_texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert (rows[i].n_tokens, rows[i].ids_sha256, rows[i].decoded_sha256) == (
            len(ids), sha256(packed(ids)).hexdigest(), sha256(decoded.encode()).hexdigest())


def test_random_words_encode_like_the_library():
    rng = random.Random(1)
    letters = ["a", "b", "th", "e", "É", "ß", "İ", "Σ", "漢", "́", "'s", "1", "½", "<|", "😀", "ﬁ", "!", "aaa", "ª"]
    words = ["".join(rng.choices(letters, k=rng.randint(1, 8))) for _ in range(3000)]
    found, tokenizer = word_bpe.WordEncoder(tokenizer_definition()).encode_units({w.encode() for w in words}), library()
    assert all(found[w.encode()] == tokenizer.encode(w, add_special_tokens=False).ids for w in words)


def test_unigram_counts_equal_the_library_with_many_ties(docs_of, odd_texts):
    pieces = [(piece, -float(i // 3000)) for i, (piece, _) in enumerate(scored_pieces())]
    low = min(score for _, score in pieces)
    vocabulary = [("<unk>", low), *((f"<0x{b:02X}>", low) for b in range(256)), *pieces]
    tokenizer = Tokenizer(models.Unigram(vocabulary, 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    texts = odd_texts + ["over there,  the other thing", " leading", "trailing "]
    rows = {r.doc_id: r.n_tokens for r in unigram_counts.token_counts(docs_of(texts), pieces).collect()}
    assert rows == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_packed_documents_hold_every_token_once(docs_of, odd_texts):
    tokenizer = library()
    rows = packing.pack_documents(docs_of(odd_texts), tokenizer_definition()).collect()
    for i, text in enumerate(odd_texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
        assert sum(p.length for p in pieces) == len(ids) == pieces[0].doc_tokens
        assert all(p.ids_crc32 == zlib.crc32(packed(ids[p.start:p.start + p.length])) for p in pieces)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n <= 2048 and n & (n - 1) == 0 for n in sequences.values())


def test_packing_keeps_all_three_limits(spark):
    rng = random.Random(2)
    rows = [(i, n, n // 2) for i, n in enumerate(rng.randint(0, 900) for _ in range(500))] + [(900, None, None), (901, 5000, 10)]
    found = packing.pack_examples(spark.createDataFrame(rows, "example_id long, tokens long, loss_tokens long"), 2048, 6, 900).collect()
    sizes = {i: (n or 0, loss or 0) for i, n, loss in rows}
    assert sorted(r.example_id for r in found) == [i for i in sorted(sizes) if sizes[i][0]]
    by = {}
    for r in found:
        by.setdefault(r.sequence_id, []).append(sizes[r.example_id])
    alone = [s for s in by.values() if s == [(5000, 10)]]
    assert len(alone) == 1
    assert all(sum(n for n, _ in s) <= 2048 and len(s) <= 6 and sum(x for _, x in s) <= 900 for s in by.values() if s not in alone)


def test_scarce_room_decides_what_goes_in():
    assert packing.pack([6, 4, 4], [0, 4, 0], (10, 9, 4)) == [[(1, 0, 4), (0, 0, 6)], [(2, 0, 4)]]
    assert packing.pack([6, 6], [6, 6], (10, 9, 10), cut=True) == [[(0, 0, 6), (1, 0, 4)], [(1, 4, 2)]]


def test_tables_without_rows(docs_of):
    none = docs_of(["x"]).limit(0)
    assert packing.pack_documents(none, tokenizer_definition()).count() == 0
    assert word_bpe.encoding_digests(none, tokenizer_definition()).count() == 0
    assert unigram_counts.token_counts(none, scored_pieces()).count() == 0
