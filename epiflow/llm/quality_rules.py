"""Line-first quality rules.

Each line of a document is judged on its own: noise punctuation, navigation
and boilerplate lines fail and are removed. A document is then rejected if
too little of its text is left, or if it is too short or too repetitive as
a whole. Everything runs in built-in column functions, so no row leaves the
JVM and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.text import settled, words
from epiflow.sources.tables import read_table

# Phrases of page furniture. They only count in lines short enough to be furniture that
# don't end like a sentence, or that hold little else.
# Licence lines stay: they say how the text may be used.
BOILERPLATE = (r"(?i)\b((accept|allow|all|our|use|uses|these) cookies|cookie (policy|settings|notice|preferences)"
               r"|privacy policy|terms (of|and) (use|service|conditions)"
               r"|enable javascript|sign (in|up)|log ?in|subscribe|newsletter|read more|click here"
               r"|skip to content|share this)\b")
BOILERPLATE_WORDS = 25
WORDS_A_PHRASE = 6
SENTENCE_END = r"[.!?。！？…][\"'”’»)]*\s*$"

# A separator standing alone between menu entries.
SEPARATOR = r"(?<!\S)[|»›·•>/]+(?!\S)"
# Two or more marks in a row that end a word: "now!!", "price$$$".
NOISE_MARKS = r"[!?#$%&*]{2,}(?!\S)"

REPEAT_WINDOW = 5


def line_passes(line: Column) -> Column:
    """True for blank lines and for lines that read as text."""
    n_words = F.regexp_count(line, F.lit(r"\S+"))
    clutter = F.regexp_count(line, F.lit(f"{SEPARATOR}|{NOISE_MARKS}"))
    phrases = F.regexp_count(line, F.lit(BOILERPLATE))
    furniture = ((n_words <= BOILERPLATE_WORDS) & (phrases > 0)
                 & ((n_words <= phrases * WORDS_A_PHRASE) | ~line.rlike(SENTENCE_END)))
    return (clutter * 5 <= n_words) & ~furniture


def with_repeats(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside five-word windows that occur twice or more.

    Needs ``_words``. Windows are compared by 64-bit hash. Only texts that do
    hold a repeated window are sorted to find which words they cover.
    """
    later = ", ".join(f"get(_words, i + {k})" for k in range(1, REPEAT_WINDOW))
    hashed = F.expr(f"transform(_words, (x, i) -> xxhash64(x, {later}))")
    return (docs
            .withColumn("_windows", F.slice(hashed, 1, F.greatest(F.size("_words") - REPEAT_WINDOW + 1, F.lit(0))))
            .withColumn("_ranked", F.expr(
                "CASE WHEN size(array_distinct(_windows)) < size(_windows) "
                "THEN sort_array(transform(_windows, (h, i) -> struct(h, i))) END"))
            .withColumn("_starts", F.expr(
                "sort_array(transform(filter(_ranked, (x, k) -> x.h <=> get(_ranked, k - 1).h "
                "OR x.h <=> get(_ranked, k + 1).h), x -> x.i))"))
            # Windows overlap: each adds the words up to the next repeated window.
            .withColumn("n_repeat_words", F.expr(
                f"coalesce(aggregate(transform(_starts, (s, k) -> least({REPEAT_WINDOW}, "
                f"coalesce(get(_starts, k + 1) - s, {REPEAT_WINDOW}))), 0L, (n, x) -> n + x), 0L)"))
            .drop("_windows", "_ranked", "_starts"))


def judge_quality(docs: DataFrame, text: str = "text", min_words: int = 10,
                  max_repeat_percent: int = 20, min_kept_share: float = 0.35) -> DataFrame:
    """Add the cleaned text, the counts behind the verdict and the verdict.

    New columns: ``clean_text`` (lines that pass), ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``n_failed_lines``,
    ``base_failed`` (too short or too repetitive) and ``kept``. A null or blank
    text has no words and fails. Repeated rows are judged alike, an empty table
    stays empty, and other columns pass through; a column named like a new one
    is replaced.
    """
    source = F.coalesce(F.col(text), F.lit(""))
    counted = with_repeats(docs.withColumn("_words", words(F.col(text))))
    lines = F.split(source, "\n")
    return settled(
        counted
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
            .withColumn("n_symbols", F.regexp_count(source, F.lit(r"[#*$%&|<>]")).cast("long"))
            .withColumn("_lines", lines)
            .withColumn("_full", F.filter("_lines", lambda x: x.rlike(r"\S")))
            .withColumn("n_dup_lines", (F.size("_full") - F.size(F.array_distinct("_full"))).cast("long"))
            .withColumn("_passed", F.filter("_lines", line_passes))
            .withColumn("n_failed_lines", (F.size("_lines") - F.size("_passed")).cast("long"))
            .withColumn("clean_text", F.array_join("_passed", "\n"))
            .withColumn("_left", F.length(F.regexp_replace("clean_text", r"\s+", "")))
            .withColumn("base_failed", (F.col("n_words") < min_words)
                        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed")
                        & (F.col("_left") >= min_kept_share * F.col("word_chars")))
            .drop("_words", "_lines", "_full", "_passed", "_left"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "n_failed_lines")
