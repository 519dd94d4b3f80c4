"""Benchmark decontamination by template.

Numbers, names and units become typed placeholders, so a question that was
asked again with other values keeps its template. Windows of template words,
and of the lower-case words themselves, are joined by hash; each document and
item that meet are then compared word by word, and the values behind the
placeholders must be swapped consistently. The plain words find copies in
capitals, where every word looks like a name, and items full of numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.text import broadcast_if_small, settled
from epiflow.sources.tables import read_table

UNITS = ("mm cm m km in ft mi mg g kg lb oz ml l s min h ms kb mb gb "
         "metre metres meter meters kilometre kilometres kilometer kilometers mile miles inch inches foot feet "
         "gram grams kilogram kilograms pound pounds ounce ounces litre litres liter liters "
         "second seconds minute minutes hour hours day days week weeks month months year years "
         "dollar dollars euro euros cent cents percent degree degrees").split()

WINDOW = 8   # words that are joined
STRIDE = 4   # documents give a window at every fourth word, so runs of 11 words always meet; at more if items are shorter
MIN_LITERAL = 5  # words of a template window that are not placeholders
WIDER = (12, 16, 24, 32)  # windows for items without that many in any eight words
SHORT_LITERAL = 3  # the same for items shorter than a window, which are joined whole
SHORTEST = 3  # words of an item


def plain_words(text: Column) -> Column:
    """Lower-case words by white space; as many as :func:`template_words` gives."""
    return F.split(F.lower(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " "))), " ")


def template_words(text: Column) -> Column:
    """Lower-case words with numbers, units after numbers, and names replaced by their type.

    A name is a capitalised word that doesn't start a sentence.
    """
    t = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " "))
    t = F.regexp_replace(t, r"(?<![^\s$€£(])(?=[0-9])[0-9][0-9.,:/]*(?<![.,:])", "<number>")
    t = F.regexp_replace(t, r"(?<=<number> )(?i:" + "|".join(sorted(UNITS, key=len, reverse=True)) + r")(?![\p{L}\p{N}])",
                         "<unit>")
    t = F.regexp_replace(t, r"(?<=[\p{L}>,;] )\p{Lu}\p{L}*+", "<name>")
    return F.split(F.lower(t), " ")


def shared_templates(docs: DataFrame, items: DataFrame, min_words: int = 13, min_share: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other values.

    ``docs``: doc_id and text; ``items``: item_id and text. A document holds an
    item if ``min_words`` words in place agree, as they are or by template (or
    ``min_share`` of a shorter item), and the placeholders' values map one to
    one. Case doesn't matter. Returns doc_id,
    item_id, at (the item's first word in the document), n_words, n_slots and
    n_changed (placeholders, and those with another value). Null texts and
    items under three words match nothing. An item repeated under several ids
    is reported for each.
    """
    templates = items.where("text IS NOT NULL").select(
        "item_id", plain_words(F.col("text")).alias("item_raw"), template_words(F.col("text")).alias("item")).where(
        F.size("item") >= SHORTEST)
    literal = "size(filter({}, x -> NOT x rlike '<(number|unit|name)>'))".format
    # Usual windows must do wherever a document's first one starts; the wider ones are taken at every word.
    starts = "filter(sequence(0, size(item) - {0}), i -> " + literal("slice(item, i + 1, {0})") + f" >= {MIN_LITERAL})"
    enough_at = (f"WHEN size(array_distinct(transform({starts.format(WINDOW)}, i -> i % {STRIDE}))) = {STRIDE} THEN {WINDOW} "
                 + " ".join(f"WHEN _n >= {size} AND size({starts.format(size)}) > 0 THEN {size}" for size in WIDER))
    # Short items and those with few literal words need windows of another size, beside the usual ones.
    sized = templates.withColumn("_n", F.size("item")).withColumn(
        "_own", F.expr(f"CASE WHEN _n < {WINDOW} THEN _n {enough_at} ELSE _n END")).checkpoint()
    own_sizes = [r[0] for r in sized.where((F.col("_own") != WINDOW) & (F.col("_own") <= WIDER[-1]))
                 .select("_own").distinct().orderBy("_own").collect()]  # a few dozen at most
    shortest = sized.where(F.col("_n") >= WINDOW).agg(F.min("_n")).first()[0] or WINDOW
    strides = {WINDOW: min(STRIDE, shortest - WINDOW + 1)} | {size: 1 for size in own_sizes}
    least = F.when(F.col("_n") == F.col("_size"), F.least(F.lit(SHORT_LITERAL), F.col("_n"))).otherwise(MIN_LITERAL)
    asked = (sized.withColumn("_size", F.explode(F.array_distinct(F.array(F.lit(WINDOW), "_own"))))
             .where("_size <= _n")
             .select("item_id", "item", "item_raw", "_n", "_size", F.explode(F.expr("sequence(0, _n - _size)")).alias("item_at"))
             .withColumn("_window", F.slice("item", F.col("item_at") + 1, F.col("_size")))
             .withColumn("_plain", F.slice("item_raw", F.col("item_at") + 1, F.col("_size")))
             .select("item_id", "item_at", F.explode(F.array_distinct(F.array(
                 F.xxhash64("_plain"), F.when(F.expr(literal("_window")) >= least, F.xxhash64("_window"))))).alias("hash"))
             .where("hash IS NOT NULL"))
    places = ", ".join(
        f"flatten(transform(IF(size(_words) >= {size}, sequence(0, size(_words) - {size}, {stride}), array()), i -> transform("
        f"array_distinct(array(xxhash64(slice(_words, i + 1, {size})), xxhash64(slice(_plain, i + 1, {size})))), "
        "h -> struct(i AS at, h AS hash))))" for size, stride in strides.items())
    windows = (docs.select("doc_id", template_words(F.col("text")).alias("_words"), plain_words(F.col("text")).alias("_plain"))
               .withColumn("_marks", F.expr(f"concat({places})"))
               .select("doc_id", F.explode_outer("_marks").alias("mark"))  # the other explode splits texts twice
               .select("doc_id", "mark.at", "mark.hash"))
    met = (windows.join(broadcast_if_small(asked), "hash")
           .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("at")).distinct().checkpoint())

    # The words of both that face each other; an item may start before the document does.
    together = (docs.select("doc_id", "text").join(broadcast_if_small(met), "doc_id")
                .withColumn("_raw", plain_words(F.col("text"))).withColumn("_words", template_words(F.col("text")))
                .drop("text").join(broadcast_if_small(templates, 20_000), "item_id")
                .withColumn("word", F.expr("slice(item, greatest(-at, 0) + 1, size(item))"))
                .withColumn("asked", F.expr("slice(item_raw, greatest(-at, 0) + 1, size(item))"))
                .withColumn("same", F.expr("slice(_words, greatest(at, 0) + 1, size(item) + least(at, 0))"))
                .withColumn("found", F.expr("slice(_raw, greatest(at, 0) + 1, size(item) + least(at, 0))"))
                .withColumn("_faced", F.arrays_zip("word", "same", "asked", "found"))
                .withColumn("_same", F.filter(
                    "_faced", lambda x: (x["word"] == x["same"]) | (x["asked"] == x["found"])))
                .withColumn("_slots", F.expr("filter(_same, x -> x.word rlike '<(number|unit|name)>')"))
                .withColumn("n_words", F.size("_same"))
                .withColumn("n_slots", F.size("_slots"))
                .withColumn("n_changed", F.expr("size(filter(_slots, x -> x.asked <> x.found))")))
    pairs = F.size(F.array_distinct(F.transform("_slots", lambda x: F.struct(x["asked"], x["found"]))))
    one_to_one = ((pairs == F.size(F.array_distinct("_slots.asked")))
                  & (pairs == F.size(F.array_distinct("_slots.found"))))
    enough = F.col("n_words") >= F.least(F.lit(min_words), F.ceil(min_share * F.size("item")))
    return settled(together).where(enough & one_to_one).select("doc_id", "item_id", "at", "n_words", "n_slots", "n_changed")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a document holds an item of ``benchmark``."""
    return shared_templates(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                            read_table(spark, data_dir, "benchmark"))
