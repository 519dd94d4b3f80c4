import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from epiflow.llm.packing import (default_tokenizer, document_packing, packed_sequences, piece_lengths, word_encoder)
from epiflow.sources.tables import read_table


def test_every_id_lies_in_one_piece_and_sequences_are_full(spark, sf001):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    ids = {r.doc_id: np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
           for r in read_table(spark, sf001, "documents").collect()}
    starts, sequences = defaultdict(int), defaultdict(list)
    for r in document_packing(spark, sf001).orderBy("doc_id", "start").collect():
        assert r.start == starts[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        starts[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert starts == {i: len(x) for i, x in ids.items()}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
    assert sum(starts.values()) > 0.95 * 1024 * len(sequences)


def test_cached_words_encode_like_whole_texts():
    encode, tokenizer = word_encoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    for text in ["", " ", "a", "it's  two", "x\n y", "tab\tand\r\nline", "Ünï çode 東京 12,5 %", "a   b", " lead", "trail ",
                 "a<|endoftext|> b", "can't   won't", "a b  c"]:
        assert list(np.frombuffer(encode(text), "<u4")) == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_marks_and_letters_encode_like_whole_texts():
    encode, tokenizer = word_encoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    for text in ["été.", " École, là!", "a,", ".", "?!", "\néa.", "can't.", "abc...", "\u00aax \u00adx", "don't, it's.", "\u0130\u024f x."]:
        assert list(np.frombuffer(encode(text), "<u4")) == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_new_words_skip_the_whole_encoder(monkeypatch):
    tokenizer, encoded = Tokenizer.from_file(default_tokenizer()), []

    class Watched:
        from_file = staticmethod(lambda path: Watched())

        def __getattr__(self, name):
            return getattr(tokenizer, name)

        def encode(self, text, **options):
            encoded.append(text)
            return tokenizer.encode(text, **options)

    monkeypatch.setattr("tokenizers.Tokenizer", Watched)
    encode = word_encoder.__wrapped__(default_tokenizer())
    text = "word word, word. Wörter, Wörter! wording"
    assert list(np.frombuffer(encode(text), "<u4")) == tokenizer.encode(text, add_special_tokens=False).ids
    assert set(encoded) <= {",", ".", "!"}


def test_pieces():
    assert piece_lengths(1, 1024) == [1] and piece_lengths(2048, 1024) == [1024, 1024]
    assert all(sum(piece_lengths(n, 1024)) == n and min(piece_lengths(n, 1024)) > 0 for n in range(1, 4000))


def test_sequences_hold_the_ids(frame):
    rows = [(1, None), (2, ""), (3, "some words"), (4, "long " * 5000)]
    got = packed_sequences(frame(rows), default_tokenizer()).collect()
    assert {p.doc_id for r in got for p in r.pieces} == {1, 2, 3, 4}
    assert all(len(r.ids) == 4 * r.n_tokens == 4 * sum(p.length for p in r.pieces) for r in got)
    assert packed_sequences(frame([]), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0
