"""Harmonic packing of tokenised documents into training sequences.

Pieces of documents are classed by how many of them fit a sequence: class j
holds lengths up to 1/j of the capacity, and each of its sequences takes
exactly j pieces. A class fills its sequences without looking at any other,
so groups of documents are packed side by side. A document gives full
sequences first; its rest is cut at reciprocal lengths as long as the last
part would leave more than a few per cent of a sequence empty.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiflow.sources.tables import read_table

CAPACITY = 1024
END_ID = 0  # closes every document
UNCUT_CLASS = 16  # parts this small waste under 1/16 of a sequence and stay whole
DOCUMENTS_PER_GROUP = 50_000
CACHED_WORDS = 500_000
CACHED_LENGTH = 64
# The four control characters are white space to Python but not to the tokeniser.
WORDS = re.compile(r"[^\S\x1c-\x1f]*+[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
# Latin letters with at most one blank before them stay together in byte-level tokenisers; a mark after them is cut off.
LETTERS = re.compile(r" ?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+")
MARKS = frozenset(".,;:!?")
# Byte-level vocabularies write a byte without a visible Latin-1 character as one from U+0100 on.
HIDDEN_BYTES = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}


def piece_lengths(total: int, capacity: int = CAPACITY) -> list[int]:
    """Where to cut a document of ``total`` ids."""
    pieces, rest = [capacity] * (total // capacity), total % capacity
    while rest:
        fits = -(-capacity // rest)  # the fewest pieces to a sequence that are no longer than the rest
        piece = rest if fits >= UNCUT_CLASS else capacity // fits
        pieces.append(piece)
        rest -= piece
    return pieces


@lru_cache(maxsize=1)
def word_encoder(path: str):
    """A function from text to token ids as little-endian 32-bit bytes.

    The pre-tokeniser always cuts between a visible character and white space,
    so a text is encoded word by word, each with the white space before it, and
    words met before come from a cache of bounded size. The encoder stays with
    the Python worker, so later tasks start with the words of earlier ones.
    With a byte-level tokeniser, new words of Latin letters go straight to its
    vocabulary, and one with a mark at its end is looked up without it.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    model = tokenizer.model

    def as_bytes(word: str) -> str:
        return word.encode().decode("latin-1").translate(HIDDEN_BYTES)

    def cut(text: str) -> list[str]:
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] if tokenizer.pre_tokenizer else []

    byte_level = tokenizer.normalizer is None and cut(" \u00e9a, b") == [as_bytes(" \u00e9a"), ",", as_bytes(" b")]

    class Known(dict):
        def __missing__(self, word: str) -> bytes:
            if byte_level and word[-1] in MARKS and LETTERS.fullmatch(word, 0, len(word) - 1):
                found = self[word[:-1]] + self[word[-1]]
            else:
                if byte_level and LETTERS.fullmatch(word):
                    ids = [token.id for token in model.tokenize(as_bytes(word))]
                else:
                    ids = tokenizer.encode(word, add_special_tokens=False).ids
                found = struct.pack(f"<{len(ids)}I", *ids)
            if len(word) <= CACHED_LENGTH:
                if len(self) >= CACHED_WORDS:
                    self.clear()
                self[word] = found
            return found

    known = Known()
    return lambda text: b"".join(map(known.__getitem__, WORDS.findall(text)))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut them.

    Returns doc_id, start (ids of the document before the piece), ids (32-bit
    little-endian) and doc_tokens. A null or empty text is one piece that holds
    the end id only.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer)
        end = END_ID.to_bytes(4, "little")
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                start = 0
                for length in piece_lengths(len(ids) // 4, capacity):
                    rows.append((doc_id, start, ids[4 * start:4 * (start + length)], len(ids) // 4))
                    start += length
                size += len(ids)
                if size > 16_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id bigint, start bigint, ids binary, doc_tokens bigint")


def pack_pieces(pieces: DataFrame, groups: int, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with doc_id, start and length.

    Documents are dealt into ``groups`` by hash; each group's classes fill
    sequences of their own, so only the last one of each is part empty. Use a
    group for some ten thousand documents. Other columns pass through.
    """
    fits = F.floor(F.lit(capacity) / F.col("length"))
    own = ["_group", "_fits"]
    ranked = (pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
              .withColumn("_fits", fits)
              .withColumn("_rank", F.row_number().over(Window.partitionBy(*own).orderBy("doc_id", "start")) - 1)
              .withColumn("_nth", F.floor(F.col("_rank") / F.col("_fits"))))
    before = Window.partitionBy(*own, "_nth").orderBy("_rank").rowsBetween(Window.unboundedPreceding, -1)
    # Group, class and running number side by side in one 64-bit id.
    return (ranked.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long"))
            .withColumn("sequence_id", F.shiftleft("_group", 43) + F.shiftleft("_fits", 26) + F.col("_nth"))
            .drop(*own, "_rank", "_nth"))


def group_count(docs: DataFrame) -> int:
    return docs.count() // DOCUMENTS_PER_GROUP + 1


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Training sequences: sequence_id, ids, n_tokens and the pieces they hold (doc_id, start, length)."""
    pieces = token_pieces(docs, tokenizer, capacity).withColumn("length", F.octet_length("ids") / 4)
    packed = pack_pieces(pieces.withColumn("length", F.col("length").cast("long")), group_count(docs), capacity)
    held = F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id", "start", "length")))
    return (packed.groupBy("sequence_id").agg(held.alias("held"), F.sum("length").alias("n_tokens"))
            .select("sequence_id", F.expr("aggregate(held.ids, X'', (a, x) -> concat(a, x))").alias("ids"), "n_tokens",
                    F.transform("held", lambda h: F.struct(h["doc_id"].alias("doc_id"), h["start"].alias("start"),
                                                           h["length"].alias("length"))).alias("pieces")))


def document_packing(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies. ``tokenizer`` defaults to a file in TOKENIZER_DIR."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = token_pieces(docs, tokenizer or default_tokenizer()).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack_pieces(pieces, group_count(docs)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
