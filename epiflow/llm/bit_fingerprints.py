"""Near-duplicate documents by 64-bit fingerprints (SimHash), compared exactly.

Each bit of a fingerprint is the majority of that bit over the hashes of all
three-word shingles, so similar texts differ in few bits. Distinct
fingerprints are laid out in tiles by the number of bits set in each half.
Two tiles are compared, with exclusive-or and bit counts over numpy arrays,
only if these numbers allow a distance within the radius; no link is missed.
Documents with equal fingerprints take part once. The comparisons still grow
with the square of the distinct fingerprints: more ``parts`` leave out more
of them (half of all pairs are compared with 1, a quarter with 2, a twentieth
with 4) at the price of smaller tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.components import connected_components
from epiflow.llm.tiles import steps_between, tile_pairs
from epiflow.sources.tables import read_table

SHINGLE = 3
TILE = 4096


def fingerprint(text: str) -> int:
    """The majority of each bit over the XXH64 hashes (seed 42) of the shingles; 0 for a text without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()  # ASCII case and white space: these are bytes
    if not words:
        return 0
    n = max(len(words) - SHINGLE + 1, 1)
    shingles = zip(*(islice(words, k, None) for k in range(SHINGLE))) if len(words) >= SHINGLE else [words]
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(42))
    ones = np.zeros(64, np.int64)
    while len(part := np.fromiter(islice(hashes, 65_536), ">u8")):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = [fingerprint(text.as_py() or "") for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["id", "fingerprint"])


def _merged(label: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """``label`` (for each node the smallest one it is joined with) after more links."""
    while True:
        a, b = label[u], label[v]
        if (a == b).all():
            return label
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]


def _close_values(radius: int):
    """Links between the fingerprints of two tiles, as few as join all that lie within ``radius``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column("left"), batch.column("right")):
                a, b = left.values.to_numpy(), right.values.to_numpy()
                label = np.arange(len(a) + len(b))
                for at in range(0, len(a), 16):  # a few rows at a time stay in the processor's cache
                    apart = np.bitwise_count((a[at:at + 16, None] ^ b).view(np.uint64))
                    if apart.min() <= radius:
                        u, v = np.nonzero(apart <= radius)
                        label = _merged(label, u + at, v + len(a))
                values = np.concatenate([a, b])
                linked = np.flatnonzero(values != values[label])
                if len(linked):
                    yield pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[label[linked]])], ["a", "b"])

    return compare


def bits_set(parts: int):
    """The number of bits set in each of ``parts`` equal parts of the column ``fingerprint``."""
    size = 64 // parts
    mask = F.lit((1 << size) - 1 if parts > 1 else -1)
    return F.array(*[F.bit_count(F.shiftrightunsigned("fingerprint", size * k).bitwiseAND(mask)) for k in range(parts)])


def similar_fingerprints(docs: DataFrame, radius: int = 3, parts: int = 2) -> DataFrame:
    """(id, fingerprint, component) for each row of ``docs`` (id, never null; text).

    Texts are compared without regard to the case of A-Z. Documents whose
    fingerprints differ in at most ``radius`` bits are linked; ``component`` is
    the smallest id that links reach. Null texts and texts without words have
    the fingerprint 0 and are linked like any other. Repeated rows come back as
    often as they are given; an empty table gives an empty result.
    """
    marked = docs.select(F.col("id").cast("long"), "text").mapInArrow(
        _fingerprints, "id bigint, fingerprint bigint").checkpoint()
    heads = marked.groupBy("fingerprint").agg(F.min("id").alias("head")).checkpoint()
    rows = heads.select(bits_set(parts).alias("key"), F.col("fingerprint").alias("item"), F.lit(1).alias("weight"))
    links = tile_pairs(rows, steps_between(parts, radius, radius), TILE).mapInArrow(
        _close_values(radius), "a bigint, b bigint").distinct().checkpoint()
    joined = heads.join(connected_components(links).withColumnRenamed("id", "fingerprint"), "fingerprint").checkpoint()
    smallest = joined.groupBy("component").agg(F.min("head").alias("first"))
    classes = (heads.join(joined.join(smallest, "component").select("fingerprint", "first"), "fingerprint", "left")
               .select("fingerprint", F.coalesce("first", "head").alias("component")))
    return marked.join(classes, "fingerprint").select("id", "fingerprint", "component")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and component of every document, at 3 bits or fewer."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return similar_fingerprints(docs).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))
