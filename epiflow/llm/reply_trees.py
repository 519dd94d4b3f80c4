"""Chat formatting of reply trees.

Messages name the message they answer. Self-joins that double their reach
each time list the messages on every path from a leaf up to its root; the
branches of a tree are ranked by score, and each chosen path is written as
one conversation with marked turns and a loss mask over the replies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Strings with a meaning for this template or for other common ones.
CONTROL_STRINGS = (TURN_START, TURN_END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

_REST = r"(?=\\*(?:" + "|".join("\\Q" + s[1:] + "\\E" for s in CONTROL_STRINGS) + "))"


def escape(text: Column) -> Column:
    """Break up control strings by a backslash after their first character.

    A string that already holds such backslashes gets one more, which makes
    :func:`unescape` exact for every text.
    """
    return F.regexp_replace(text, r"([<\[])" + _REST, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\" + _REST, "$1")


def reply_paths(messages: DataFrame) -> DataFrame:
    """Rows (leaf, id, height): each leaf with every message up to its root.

    ``messages`` has ``id`` (unique) and ``parent_id``; a parent that is null
    or missing makes the message a root. Round k adds the ancestors 2**k to
    2**(k+1) - 1 steps up, so a path of a million messages takes 20 rounds.
    Messages that answer each other in a ring, and answers to them, have no
    root and no path; they are found on the links alone, before any path is built.
    """
    ids = messages.select(F.col("id").alias("up"))
    jump = (messages.select("id", F.col("parent_id").alias("up"))
            .join(ids, "up", "left_semi").select("id", "up").checkpoint())
    leaves = messages.select("id").join(jump.select(F.col("up").alias("id")), "id", "left_anti")
    jumps = []
    for _ in range(jump.count().bit_length()):
        if jump.isEmpty():
            break
        jumps.append(jump)
        jump = (jump.alias("near").join(jump.alias("far"), F.col("near.up") == F.col("far.id"))
                .select("near.id", "far.up").checkpoint())
    # What still has an ancestor after more steps than there are answers runs in a ring.
    leaves = leaves.join(jump.select("id"), "id", "left_anti")
    paths = leaves.select(F.col("id").alias("leaf"), "id", F.lit(0).alias("height"))
    for k, jump in enumerate(jumps):
        further = paths.join(jump, "id").select("leaf", F.col("up").alias("id"),
                                                (F.col("height") + 2 ** k).alias("height"))
        paths = paths.unionByName(further).checkpoint()
    return paths


def format_reply_trees(messages: DataFrame, best: int | None = None) -> DataFrame:
    """One formatted conversation per chosen root-to-leaf path.

    ``messages``: tree_id, id, parent_id, role, text and score (the branch's
    score is the mean over its messages, null counting as 0). ``best`` keeps
    that many branches of each tree; ties go to the smaller leaf id. Returns
    tree_id, leaf, branch_rank, score, formatted and loss_spans (0-based
    start and length, in code points of ``formatted``, of each assistant
    text). Null roles and texts are written as empty ones.
    """
    told = messages.select("tree_id", "id", F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"),
                           F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    paths = reply_paths(messages)
    chosen = (paths.join(told.select("id", "tree_id", "score"), "id")
              .groupBy("tree_id", "leaf").agg(F.avg("score").alias("score")))
    ranked = chosen.withColumn("branch_rank", F.row_number().over(
        Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf")))
    if best is not None:
        ranked = ranked.where(F.col("branch_rank") <= best)

    before = Window.partitionBy("leaf").orderBy(F.desc("height")).rowsBetween(Window.unboundedPreceding, -1)
    turns = (paths.join(told.select("id", "role", "text"), "id")
             .withColumn("head", F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n")))
             .withColumn("body", escape(F.col("text")))
             .withColumn("written", F.concat("head", "body", F.lit(TURN_END + "\n")))
             .withColumn("start", F.coalesce(F.sum(F.length("written")).over(before), F.lit(0)).cast("int")))
    span = F.when(F.col("role") == "assistant", F.struct(
        (F.col("start") + F.length("head")).alias("start"), F.length("body").alias("length")))
    turns = turns.groupBy("leaf").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("start", "written")))["written"], "").alias("formatted"),
        F.array_sort(F.collect_list(span)).alias("loss_spans"))
    return ranked.join(turns, "leaf").select("tree_id", "leaf", "branch_rank", "score", "formatted", "loss_spans")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as structs of role and text."""
    pieces = F.split(formatted, "\\Q" + TURN_END + "\\E\n")
    turns = F.slice(pieces, 1, F.size(pieces) - 1)
    return F.transform(turns, lambda t: F.struct(
        F.url_decode(F.regexp_extract(t, r"^<\|im_start\|>([^\n]*)\n", 1)).alias("role"),
        unescape(F.regexp_replace(t, r"^<\|im_start\|>[^\n]*\n", "")).alias("text")))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_messages(conversations: DataFrame) -> DataFrame:
    """Turn lists as reply trees without side branches: each turn answers the one before.

    Turns that share a number, or have none, keep one fixed order.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = conversations.withColumn("_at", F.row_number().over(by_turn))
    return placed.select(
        F.col("conv_id").alias("tree_id"), F.struct("conv_id", "_at").alias("id"),
        F.when(F.col("_at") > 1, F.struct("conv_id", (F.col("_at") - 1).alias("_at"))).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests, read back from the formatted text, that show each conversation came through whole."""
    done = format_reply_trees(conversation_messages(conversations))
    learned = learned_text(F.col("formatted"), F.col("loss_spans"))
    spoken = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        F.col("tree_id").alias("conv_id"), F.size(read_turns(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"), F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
        "branch_rank", "score")
