"""URL filter: written rules first, then gradient-boosted trees.

The trees see only the URL's own text: lengths, path depth, share of digits,
entropy, number of parameters, and how often labelled URLs of the same host
suffix were unwanted. They are trained on labelled URLs.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.text import ascii_lower
from epiflow.sources.tables import read_table

FEATURES = ["url_length", "host_length", "host_labels", "path_depth", "digit_share", "entropy",
            "n_parameters", "has_fragment", "suffix_rate", "suffix_seen"]

# Host, path prefix and verdict; the longest rule that fits decides.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path starts the URL's.

    A struct of ``rule`` and ``verdict``, null if none fits. The rules are a
    short hand-written list; they become part of the expression.
    """
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for h, p, v in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the features that a URL's own text gives, and its host suffix (the last two labels).

    Needs ``url``, ``host`` and ``path``. Null URLs count as empty.
    """
    url = F.coalesce("url", F.lit(""))
    length = F.length(url)
    letters = F.array_distinct(F.split(url, ""))
    shares = F.transform(letters, lambda c: (length - F.length(F.replace(url, c, F.lit("")))) / length)
    return (urls.withColumn("url_length", length)
            .withColumn("host_length", F.length("host"))
            .withColumn("host_labels", F.size(F.split("host", r"\.")))
            .withColumn("path_depth", F.regexp_count("path", F.lit("/[^/]")))
            .withColumn("digit_share", F.regexp_count(url, F.lit("[0-9]")) / F.greatest(length, F.lit(1)))
            .withColumn("entropy", F.when(length > 0, F.aggregate(
                F.filter(shares, lambda s: s > 0), F.lit(0.0), lambda total, s: total - s * F.log2(s))).otherwise(0.0))
            .withColumn("n_parameters", F.regexp_count(url, F.lit(r"[?&][^&#]")))
            .withColumn("has_fragment", F.instr(url, "#").cast("boolean").cast("int"))
            .withColumn("suffix", F.substring_index("host", ".", -2)))


def with_suffix_rate(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    return (urls.join(suffixes, "suffix", "left")
            .withColumn("suffix_rate", F.coalesce("suffix_rate", F.lit(0.5)))
            .withColumn("suffix_seen", F.coalesce("suffix_seen", F.lit(0.0))))


def filter_urls(urls: DataFrame, labelled: DataFrame, rules: list[tuple[str, str, str]] = RULES,
                max_labelled: int = 50_000, trees: int = 20, depth: int = 4, seed: int = 7) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every row with a ``url``.

    ``labelled``: ``url`` and ``unwanted`` (0 or 1, nulls are left out). The
    trees are fitted on at most ``max_labelled`` of these rows, those with the
    smallest hashes; the suffix statistics cover all of them. If the labels
    are all alike, or there are none, every URL gets that label (allow for
    none). Null URLs, repeated rows and empty tables are judged as any others;
    columns named like new ones are replaced.
    """
    clean = urls.drop("host", "path", "rule", "verdict")
    parts = clean.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    known = lexical_features(
        labelled.where("unwanted IS NOT NULL").select("url", F.col("unwanted").cast("double").alias("label"))
        .withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))).checkpoint()
    # Smoothed towards even odds: a suffix seen once says little.
    suffixes = known.groupBy("suffix").agg(
        ((F.sum("label") + 10) / (F.count("*") + 20)).alias("suffix_rate"),
        F.log1p(F.count("*")).alias("suffix_seen"))
    sample = (with_suffix_rate(known, suffixes)
              .orderBy(F.xxhash64("url"), "url", "label").limit(max_labelled))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    classes = [r.label for r in known.select("label").distinct().limit(2).collect()]
    inputs = with_suffix_rate(lexical_features(parts), suffixes)
    if len(classes) == 2:
        model = GBTClassifier(featuresCol="_features", maxIter=trees, maxDepth=depth, stepSize=0.2, seed=seed,
                              predictionCol="_unwanted").fit(assembler.transform(sample))
        model.setRawPredictionCol("_raw").setProbabilityCol("_probability")
        judged = model.transform(assembler.transform(inputs))
    else:
        judged = inputs.withColumn("_unwanted", F.lit(classes[0] if classes else 0.0))
    fit = matching_rule(F.col("host"), F.col("path"), rules)
    return (judged.withColumn("_fit", fit)
            .withColumn("rule", F.col("_fit.rule"))
            .withColumn("verdict", F.coalesce("_fit.verdict", F.when(F.col("_unwanted") > 0, "block").otherwise("allow")))
            .select(*[F.col(f"`{c}`") for c in clean.columns], "host", "path", "rule", "verdict"))


def labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """URLs whose document has labels: unwanted if it is of low quality or toxic.

    The first number in a page's path is the id of the document it shows.
    """
    shown = pages.select("url", F.expr("try_cast(regexp_extract(url, '://[^/]+/[^0-9]*([0-9]+)', 1) AS bigint)")
                         .alias("doc_id"))
    return shown.join(labels, "doc_id").select(
        "url", ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int").alias("unwanted"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, labelled_urls(pages, read_table(spark, data_dir, "labels")))
