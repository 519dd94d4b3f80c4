"""Near-duplicate documents by a chosen-path similarity join.

Documents are sets of five-word shingles. In each of several independent
trees, a document walks down from the root: every level reads one more
minwise token of the set, and documents stay together as long as these
tokens agree. A node branches until few enough documents are left to compare
all of them; very similar documents never part, so nodes that are still large
at the deepest level are cut into blocks, by another hash in every tree.
Nodes first pass on likely links for a few spanning forests rather than all
their pairs. These are confirmed on the full sets, and linked documents form
components. Where a node had more likely links, its members that are still in
different components are then compared by their full sets. Large nodes get new
blocks as long as these join components; then all members outside of a node's
largest component are compared with every other one. Documents with equal sets stand behind the first of them from the
start, so a text copied a million times takes part once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.components import connected_components
from epiflow.llm.shingles import WordHasher, mixed, shingle_set, signature
from epiflow.llm.text import broadcast_if_small
from epiflow.sources.tables import read_table

TREES = 12
DEPTH = 5
TOKENS = 128    # minwise tokens of a set; all of them estimate the similarity
NODE_SIZE = 512
FORESTS = 3
MARGIN = 0.11   # 3.5 standard deviations of an estimate near 0.85

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(1, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _rng.integers(0, 2**63, TOKENS, dtype=np.uint64)
# The token that each tree reads at each level.
_CHOSEN = np.array([_rng.permutation(TOKENS)[:DEPTH] for _ in range(TREES)])
_CHOSEN[:, 0] = _rng.permutation(TOKENS)[:TREES]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        sizes, set_ids, paths, sketches = [], [], [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            shingles = shingle_set(hasher(text.as_py() or ""))
            sizes.append(len(shingles))
            if not len(shingles):
                set_ids.append(b"empty %d" % doc_id)
                paths.append(None)
                sketches.append(None)
                continue
            set_ids.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            tokens = signature(shingles, _FACTORS, _OFFSETS)
            node, path = np.arange(1, TREES + 1, dtype=np.uint64), []
            for level in range(DEPTH):
                node = mixed(node * np.uint64(0x9E3779B97F4A7C15) ^ tokens[_CHOSEN[:, level]])
                path.append(node.view(np.int64))
            paths.append(np.concatenate(path))
            sketches.append((mixed(tokens) & np.uint64(255)).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(set_ids, pa.binary()),
             pa.array(paths, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
            ["id", "n_shingles", "set_id", "path", "sketch"])


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        sets = [shingle_set(hasher(text.as_py() or "")).view(np.int64) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
                                         ["id", "shingles"])


def spanning_links(u: np.ndarray, v: np.ndarray, weight: np.ndarray, n: int, forests: int) -> np.ndarray:
    """Indices of the links of ``forests`` spanning forests, one after another, each of the heaviest left.

    Every component takes its heaviest link to another one, until none is left.
    """
    order = np.lexsort((v, u, -weight))
    taken = []
    for _ in range(forests):
        label, open_ = np.arange(n), order
        while len(open_):
            first = np.full(n, len(open_))
            rank = np.arange(len(open_))
            np.minimum.at(first, label[u[open_]], rank)
            np.minimum.at(first, label[v[open_]], rank)
            chosen = open_[np.unique(first[first < len(open_)])]
            taken.append(chosen)
            a, b = label[u[chosen]], label[v[chosen]]
            while True:  # the smallest label spreads along the chosen links
                low = np.minimum(label[a], label[b])
                if (label[a] == label[b]).all():
                    break
                np.minimum.at(label, a, low)
                np.minimum.at(label, b, low)
                label = label[label]
            label = label[label]
            open_ = open_[label[u[open_]] != label[v[open_]]]
        if taken:
            order = order[~np.isin(order, np.concatenate(taken))]
    return np.concatenate(taken) if taken else np.empty(0, np.int64)


def _whole_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by node, as tables that cut no node."""
    rest = None
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        nodes = table.column("node").to_numpy()
        cut = int(np.searchsorted(nodes, nodes[-1]))  # the last node may go on in the next batch
        rest = table.slice(cut)
        if cut:
            yield table.slice(0, cut)
    if rest is not None:
        yield rest


def _close_pairs(table: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of one node and different components whose sketches agree enough, and how far they agree."""
    nodes, components = table.column("node").to_numpy(), table.column("component").to_numpy()
    sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, TOKENS)
    near, near_by, alike = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]
    at = np.arange(len(nodes) - 1)
    for step in range(1, len(nodes)):  # members one place apart, then two, until no node is that large
        at = at[at + step < len(nodes)]
        at = at[nodes[at] == nodes[at + step]]
        if not len(at):
            break
        apart = at[components[at] != components[at + step]]
        for part in np.array_split(apart, len(apart) // 100_000 + 1):
            same = (sketches[part] == sketches[part + step]).mean(axis=1)
            close = same * (256 / 255) - 1 / 255 >= least
            near.append(part[close])
            near_by.append(part[close] + step)
            alike.append(same[close])
    return np.concatenate(near), np.concatenate(near_by), np.concatenate(alike)


def _likely_links(least: float):
    """Forests of likely links, with the node where it has more of them than these."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_nodes(batches):
            u, v, alike = _close_pairs(table, least)
            nodes, ids = table.column("node").to_numpy(), table.column("id").to_numpy()
            kept = spanning_links(u, v, alike, len(nodes), FORESTS)
            a, b, node = ids[u[kept]], ids[v[kept]], nodes[u[kept]]
            done = ~np.isin(node, nodes[np.delete(u, kept)])
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)),
                                              pa.array(node, mask=done)], ["a", "b", "node"])

    return compare


def _still_apart(least: float):
    """Members with a likely link to another component."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_nodes(batches):
            u, v, _ = _close_pairs(table, least)
            yield from table.select(["node", "id", "component"]).take(np.union1d(u, v)).to_batches()

    return compare


def _true_links(threshold: float):
    """Links between components by the full sets of a node's members, as few as join all they can."""
    millionths = round(threshold * 1_000_000)

    def links(ids: np.ndarray, components: np.ndarray, sets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        n, sizes = len(ids), sets.value_lengths().to_numpy()
        _, column, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared = times[column] > 1
        row, column = np.repeat(np.arange(n), sizes)[shared], (np.cumsum(times > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((n, n))
        for first in range(0, int((times > 1).sum()), 4096):
            start, end = np.searchsorted(column, (first, first + 4096))
            holds = np.zeros((n, 4096), np.float32)
            holds[row[start:end], column[start:end] - first] = 1
            common += holds @ holds.T
        _, label = np.unique(components, return_inverse=True)
        linked = common * 1_000_000 >= millionths * (sizes[:, None] + sizes - common)
        u, v = np.nonzero(np.triu(linked & (label[:, None] != label), 1))
        kept = spanning_links(label[u], label[v], common[u, v], n, 1)
        return ids[u[kept]], ids[v[kept]]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_nodes(batches):
            nodes, ids, components = (table.column(c).to_numpy() for c in ("node", "id", "component"))
            sets = table.column("shingles").combine_chunks()
            edges = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1], True])
            for start, end in zip(edges[:-1], edges[1:]):
                a, b = links(ids[start:end], components[start:end], sets.slice(start, end - start))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return compare


def node_members(sets: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """(node, id) of all nodes, and (node, id, size) of those too large to compare, which come in blocks there.

    ``sets``: id and path, one row for each distinct set.
    """
    walking = sets.where("path IS NOT NULL").select("id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)),
        lambda t: F.transform(F.sequence(F.lit(0), F.lit(DEPTH - 1)), lambda d: F.get("path", d * TREES + t))
    )).alias("tree", "nodes"))
    settled, crowded = [], None
    for level in range(DEPTH):
        placed = walking.withColumn("node", F.get("nodes", F.lit(level)))
        sizes = placed.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        met = placed.join(sizes, "node").checkpoint()
        settled.append(met.where(F.col("size") <= NODE_SIZE).select("node", "id"))
        walking = met.where(F.col("size") > NODE_SIZE)
        if walking.isEmpty():
            break
        crowded = walking.select("node", "id", "size") if level == DEPTH - 1 else None
        walking = walking.select("id", "tree", "nodes")
    if crowded is not None:
        settled.append(in_blocks(crowded, 0))
    members = settled[0]
    for more in settled[1:]:
        members = members.unionByName(more)
    return members, crowded


def in_blocks(crowded: DataFrame, turn: int) -> DataFrame:
    """Large nodes cut into blocks, others in every turn."""
    block = F.pmod(F.xxhash64("id", "node", F.lit(turn)), F.ceil(F.col("size") / NODE_SIZE))
    return crowded.select(F.xxhash64("node", block, F.lit(turn)).alias("node"), "id")


def against_all(apart: DataFrame) -> DataFrame:
    """Blocks in which every two members of a large node meet, unless both are in its largest component.

    ``apart``: node, id, size and component. The rows grow with the members
    outside of the largest component times the size of the node.
    """
    counts = apart.groupBy("node", "component").agg(F.count("*").alias("n"))
    nodes = counts.groupBy("node").agg(F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("all"))
    half = NODE_SIZE // 2
    placed = (apart.join(F.broadcast(nodes), "node")
              .withColumn("outside", F.col("component") != F.col("largest.component"))
              .withColumn("rows", F.ceil((F.col("all") - F.col("largest.n")) / half))
              .withColumn("columns", F.ceil(F.col("all") / half))
              .withColumn("row", F.pmod(F.xxhash64("id", F.lit("row")), "rows"))
              .withColumn("column", F.pmod(F.xxhash64("id", F.lit("column")), "columns")))
    met = F.transform(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1), lambda r: F.xxhash64("node", r, "column"))
    meets = F.transform(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1), lambda c: F.xxhash64("node", "row", c))
    return placed.select("id", "component", F.explode(F.array_distinct(
        F.when(F.col("outside"), F.concat(met, meets)).otherwise(met))).alias("node"))


def _side_by_side(members: DataFrame) -> DataFrame:
    return members.repartition("node").sortWithinPartitions("node", "id")


def labelled(members: DataFrame, components: DataFrame) -> DataFrame:
    """``members`` of nodes that hold more than one component, with their component."""
    known = (members.join(components, "id", "left")
             .withColumn("component", F.coalesce("component", "id")).checkpoint())
    split = (known.groupBy("node").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("node").checkpoint())
    return known.join(broadcast_if_small(split), "node", "left_semi")


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(id, n_shingles, component) for each row of ``docs`` (id, never null; text).

    Texts are compared without regard to the case of A-Z. Two documents are
    linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``; ``component`` is the smallest id that links reach. A text
    without words has no shingles and is linked with nothing. An empty table
    gives an empty result.
    """
    docs = docs.select(F.col("id").cast("long"), "text")
    sketched = docs.mapInArrow(
        _sketches, "id bigint, n_shingles bigint, set_id binary, path array<bigint>, sketch binary").checkpoint()
    heads = sketched.groupBy("set_id").agg(F.min("id").alias("head")).checkpoint()
    first = sketched.join(heads.select(F.col("head").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    sketches, least = first.select("id", "sketch"), threshold - MARGIN

    def sets_of(ids: DataFrame) -> DataFrame:
        return (docs.join(broadcast_if_small(ids), "id").dropDuplicates(["id"])
                .mapInArrow(_shingle_rows, "id bigint, shingles array<bigint>"))

    members, crowded = node_members(first)
    likely = (_side_by_side(members.join(sketches, "id").select("node", "id", F.col("id").alias("component"), "sketch"))
              .mapInArrow(_likely_links(least), "a bigint, b bigint, node bigint").checkpoint())
    links = likely.select("a", "b").distinct().checkpoint()
    sets = sets_of(links.select(F.explode(F.array("a", "b")).alias("id")).distinct().checkpoint()).checkpoint()
    common = F.size(F.array_intersect("a_set", "b_set"))
    confirmed = (links.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
                 .withColumn("common", common)
                 .where(F.col("common") >= F.lit(threshold).cast("decimal(9,6)")
                        * (F.size("a_set") + F.size("b_set") - F.col("common")))
                 .select("a", "b"))
    components = connected_components(confirmed)

    def joined(apart: DataFrame) -> DataFrame:
        """The components after all links inside the nodes of ``apart`` (node, id, component)."""
        open_ = (_side_by_side(apart.join(sketches, "id").select("node", "id", "component", "sketch"))
                 .mapInArrow(_still_apart(least), "node bigint, id bigint, component bigint").checkpoint())
        if open_.isEmpty():
            return components
        more = (_side_by_side(open_.join(sets_of(open_.select("id").distinct().checkpoint()), "id"))
                .select("node", "id", "component", "shingles")
                .mapInArrow(_true_links(threshold), "a bigint, b bigint").checkpoint())
        return components if more.isEmpty() else connected_components(more.union(components.select("id", "component")))

    unfinished = likely.where("node IS NOT NULL").select("node").distinct().checkpoint()
    if not unfinished.isEmpty():
        components = joined(labelled(members.join(broadcast_if_small(unfinished), "node", "left_semi"), components))
    if crowded is not None:
        turn, last = 1, None
        while components is not last and not (apart := labelled(crowded, components)).isEmpty():
            last = components
            components = joined(labelled(in_blocks(apart, turn), components))
            turn += 1
        if not apart.isEmpty():  # new blocks join no more by chance, so what is left meets all others
            components = joined(against_all(apart))
    classes = heads.join(components.withColumnRenamed("id", "head"), "head", "left").select(
        "set_id", F.coalesce("component", "head").alias("component"))
    return sketched.select("id", "n_shingles", "set_id").join(classes, "set_id").drop("set_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each component. Rows with a null key stay."""
    found = near_duplicates(docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), "text"), threshold)
    extra = found.where("id <> component").select(F.col("id").alias(key))
    return docs.join(extra, key, "left_anti")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document, at a similarity of 0.85."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return near_duplicates(docs, 0.85).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"))
