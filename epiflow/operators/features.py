"""Model inputs: frequency codes, one-hot feature vectors, ordinal codes,
seeded splits and stratified folds.

Frequency coding and one-hot encoding are MLlib stages, so a fitted
pipeline carries its vocabularies and scores unseen or null values as an
all-zero block.  Exact splits and folds rank rows by a seeded hash in
hash-prefix buckets (:func:`hash_rank`); ordinal ranks of near-unique values
are numbered inside value-prefix buckets (:func:`ordinal_codes`).  Neither is
a window over the whole table.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiflow.schema import MODEL_CATEGORICAL, MODEL_NUMERIC

# Pickled by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HASH_SPACE = 1 << 52
VALUE_TAG = "v:"


def frequency_indexer(columns=MODEL_CATEGORICAL) -> StringIndexer:
    """Codes by falling frequency (ties alphabetically); null/unseen get k."""
    return StringIndexer(inputCols=list(columns), outputCols=[f"{c}_index" for c in columns],
                         stringOrderType="frequencyDesc", handleInvalid="keep")


def value_tagger(columns=MODEL_CATEGORICAL) -> SQLTransformer:
    """Prefix each categorical value with a fixed tag before indexing.

    MLlib names one-hot slots after the category values and rejects an empty
    name, yet the empty string is a real category distinct from null.  The
    tag keeps every value distinct and non-empty, leaves null as null and
    keeps the code order (frequency, then value), and being a stage of the
    saved pipeline it is applied identically when scoring.
    """
    tagged = ", ".join(f"concat('{VALUE_TAG}', `{c}`) AS `{c}_tagged`" for c in columns)
    return SQLTransformer(statement=f"SELECT *, {tagged} FROM __THIS__")


def feature_stages(columns=MODEL_CATEGORICAL, numeric: str = MODEL_NUMERIC) -> list:
    """Tagger, indexer, one-hot encoder and assembler.

    The indexer keeps null and unseen values as one extra category (code k);
    the encoder drops the last category, so each block has k slots and that
    extra category is all zeros.
    """
    indexer = StringIndexer(inputCols=[f"{c}_tagged" for c in columns],
                            outputCols=[f"{c}_index" for c in columns],
                            stringOrderType="frequencyDesc", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_index" for c in columns],
                            outputCols=[f"{c}_encoded" for c in columns],
                            dropLast=True, handleInvalid="error")
    assembler = VectorAssembler(inputCols=[f"{c}_encoded" for c in columns] + [numeric],
                                outputCol="features", handleInvalid="error")
    return [value_tagger(columns), indexer, encoder, assembler]


def feature_pipeline(columns=MODEL_CATEGORICAL, numeric: str = MODEL_NUMERIC) -> Pipeline:
    return Pipeline(stages=feature_stages(columns, numeric))


def spread_for_training(df: DataFrame, *key: str) -> DataFrame:
    """Partitions for iterative fits, which reread their input many times.

    Their number and contents depend on the rows alone (a hash of ``key``,
    sorted inside), not on files or cores, so seeded sampling inside a fit
    gives the same model on every cluster. A fit starts hundreds of jobs with a
    task for each partition, so from 64 partitions on these grow to 250,000 rows.
    """
    rows = df.count()
    parts = max(8, min(-(-rows // 10_000), 64), -(-rows // 250_000))
    return df.repartition(parts, *key).sortWithinPartitions(*key)


def unit_hash(seed: int, *cols: str) -> Column:
    """A seeded hash of ``cols`` mapped to [0, 1): depends on values only."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(_HASH_SPACE)).cast("double") / F.lit(float(_HASH_SPACE))


def approximate_split(df: DataFrame, fraction: float, seed: int, key: str = "event_id") -> DataFrame:
    """Add ``side``: train when the seeded hash of the key is below ``fraction``."""
    return df.withColumn("side", F.when(unit_hash(seed, key) < fraction, "train").otherwise("test"))


# At most 2^20 buckets per group: the broadcast offset table stays around 25 MB
# however many rows there are; past a trillion rows the buckets grow instead.
_MAX_BUCKET_BITS = 20


def _bucket_bits(rows: int, per_bucket: int = 1_000_000) -> int:
    """Top hash bits to bucket on so that buckets hold about ``per_bucket`` rows."""
    bits = 1
    while bits < _MAX_BUCKET_BITS and (rows >> bits) > per_bucket:
        bits += 1
    return bits


def hash_rank(df: DataFrame, seed: int, key: str = "event_id", within: tuple[str, ...] = (),
              name: str = "rn", rows: int | None = None, per_bucket: int = 1_000_000) -> DataFrame:
    """1-based rank of each row by (seeded hash of ``key``, ``key``), per ``within`` group.

    The hash is uniform, so its top bits cut the rows into balanced buckets
    that are ordered like the hash itself.  A row's rank is the number of
    rows in earlier buckets of its group (from a per-bucket count, at most
    groups x 2^bits rows, broadcast) plus its row number inside its bucket.
    No global sort, no sampling, the same result on every run and
    partitioning, and a hot group is spread over all its buckets.
    """
    rows = df.count() if rows is None else rows
    bits = _bucket_bits(rows, per_bucket)
    h = F.xxhash64(F.lit(seed), F.col(key))
    bucket = F.shiftright(h, 64 - bits) + F.lit(1 << (bits - 1))
    x = df.withColumn("_h", h).withColumn("_b", bucket)
    counts = x.groupBy(*within, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(
        Window.partitionBy(*within).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    local = F.row_number().over(Window.partitionBy(*within, "_b").orderBy("_h", key))
    return (x.join(F.broadcast(offsets.select(*within, "_b", "_off")), [*within, "_b"])
             .withColumn(name, F.col("_off") + local)
             .drop("_h", "_b", "_off"))


def exact_split(df: DataFrame, fraction: float, seed: int, key: str = "event_id") -> DataFrame:
    """Add ``side``: exactly round(fraction * rows) rows go to train, chosen by
    a seeded order of the key (hash, then key)."""
    n = df.count()
    n_train = int(round(fraction * n))
    ranked = hash_rank(df, seed, key, name="_rn", rows=n)
    return (ranked.withColumn("side", F.when(F.col("_rn") <= n_train, "train").otherwise("test"))
                  .drop("_rn"))


def stratified_folds(df: DataFrame, folds: int, seed: int, label: str = "is_anomaly",
                     key: str = "event_id", name: str = "fold") -> DataFrame:
    """Deal rows into ``folds`` folds, per label in a seeded order, round robin.

    Within each label fold sizes differ by at most one.  Ranks per label
    come from :func:`hash_rank`, so the dominant label is spread over many
    buckets instead of one task.
    """
    ranked = hash_rank(df, seed, key, within=(label,), name="_rn")
    return (ranked.withColumn(name, ((F.col("_rn") - 1) % folds).cast("int"))
                  .drop("_rn"))


def _sortable_text(df: DataFrame, column: str) -> Column:
    """Text that sorts like the value: zero-padded non-negative integers, ISO
    dates, strings as they are."""
    kind = df.schema[column].dataType
    if isinstance(kind, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.lpad(F.col(column).cast("string"), 20, "0")
    return F.col(column).cast("string")


BROADCAST_CODES = 50_000


def ordinal_dictionary(df: DataFrame, columns: list[str], prefixes: dict[str, int] | None = None) -> DataFrame:
    """(column, value, code): each value's 0-based rank among the column's sorted
    distinct non-null values; null gets the number of distinct values.

    One pass over the rows collects the distinct (column, value) pairs of all
    columns together.  Values are ranked per column inside buckets: a column
    listed in ``prefixes`` (one with about as many distinct values as rows,
    such as a time of day) is bucketed on that many leading characters, which
    bounds a bucket's size; the others form a single bucket, bounded by their
    small domain.  A rank is the count of values in earlier buckets (a small
    table) plus the row number inside the bucket.
    """
    prefixes = prefixes or {}
    text = {c: _sortable_text(df, c) for c in columns}
    pairs = (df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("_c"), text[c].alias("_v"))
                                           for c in columns])).alias("_p"))
               .select("_p._c", "_p._v").where(F.col("_v").isNotNull()).distinct())
    bucket = F.lit("")
    for c, n in prefixes.items():
        bucket = F.when(F.col("_c") == c, F.substring("_v", 1, n)).otherwise(bucket)
    pairs = pairs.withColumn("_bk", bucket)
    counts = pairs.groupBy("_c", "_bk").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per (column, bucket): bounded by the domains and the prefix width.
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(
        Window.partitionBy("_c").orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    local = F.row_number().over(Window.partitionBy("_c", "_bk").orderBy("_v"))
    codes = (pairs.join(F.broadcast(offsets.select("_c", "_bk", "_off")), ["_c", "_bk"])
                  .select("_c", "_v", (F.col("_off") + local - 1).cast("int").alias("_code")))
    nulls = counts.groupBy("_c").agg(F.sum("_cnt").cast("int").alias("_code")) \
                  .select("_c", F.lit(None).cast("string").alias("_v"), "_code")
    # Materialised once (a reliable checkpoint in the shared folder): every
    # join reads it instead of recomputing the distinct pairs.
    return codes.unionByName(nulls).toDF("column", "value", "code").checkpoint(eager=True)


def apply_ordinals(df: DataFrame, columns: list[str], dictionary: DataFrame) -> DataFrame:
    """Replace each column by its codes in ``dictionary``.

    Null, and a value that the dictionary lacks, gets the number of the
    column's values. Small dictionaries are broadcast; that of a near-unique
    column is joined by shuffle.
    """
    sizes = {r["column"]: r["code"] for r in dictionary.where("value IS NULL").collect()}  # one row a column
    out = df
    for c in columns:
        size = sizes.get(c, 0)
        codes = dictionary.where(F.col("column") == c).select(F.col("value").alias("_v"), F.col("code").alias("_code"))
        out = (out.withColumn("_s", _sortable_text(df, c))
                  .join(F.broadcast(codes) if size < BROADCAST_CODES else codes, F.col("_s").eqNullSafe(F.col("_v")), "left")
                  .withColumn(c, F.coalesce("_code", F.lit(size))).drop("_s", "_v", "_code"))
    return out


def ordinal_codes(df: DataFrame, columns: list[str], prefixes: dict[str, int] | None = None) -> DataFrame:
    """Replace each column by its codes in the columns' own dictionary."""
    return apply_ordinals(df, columns, ordinal_dictionary(df, columns, prefixes))


def _moments(columns: list[str]):
    """For each pair of columns the sums behind their correlation, added up over a task's rows."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(columns)
        n, total, product = 0, np.zeros(size), np.zeros((size, size))
        low, high = np.full(size, np.inf), np.full(size, -np.inf)
        for batch in batches:
            if len(batch):
                rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
                n, total, product = n + len(rows), total + rows.sum(0), product + rows.T @ rows
                low, high = np.minimum(low, rows.min(0)), np.maximum(high, rows.max(0))
        i, j = (x.ravel() for x in np.indices((size, size)))
        if n:
            yield pa.RecordBatch.from_pydict({
                "i": i, "j": j, "n": np.full(size * size, float(n)), "sx": total[i], "sy": total[j],
                "sxx": product[i, i], "syy": product[j, j], "sxy": product[i, j],
                "lx": low[i], "hx": high[i], "ly": low[j], "hy": high[j]})

    return add_up


def pearson_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """(x, y, r) for every ordered pair of number columns without nulls; r is null when either is constant.

    Each task adds up the outer products of its rows; the sums of all tasks,
    a few for each pair of columns, make up the coefficients.
    """
    schema = "i long, j long, n double, sx double, sy double, sxx double, syy double, sxy double, " \
             "lx double, hx double, ly double, hy double"
    sums = (df.select(*columns).mapInArrow(_moments(columns), schema).groupBy("i", "j")
            .agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")],
                 (F.min("lx") < F.max("hx")).alias("x_varies"), (F.min("ly") < F.max("hy")).alias("y_varies")))
    names = F.array(*map(F.lit, columns))
    r = F.expr("CASE WHEN i = j THEN 1D ELSE (n * sxy - sx * sy) / sqrt((n * sxx - sx * sx) * (n * syy - sy * sy)) END")
    pairs = F.explode(F.sequence(F.lit(0), F.lit(len(columns) ** 2 - 1))).alias("at")
    every = df.sparkSession.range(1).select(pairs).select(
        F.expr(f"cast(at div {len(columns)} AS long)").alias("i"), F.expr(f"cast(at % {len(columns)} AS long)").alias("j"))
    return every.join(sums, ["i", "j"], "left").select(
        F.get(names, F.col("i").cast("int")).alias("x"), F.get(names, F.col("j").cast("int")).alias("y"),
        F.when(F.col("x_varies") & F.col("y_varies"), r).alias("r"))
