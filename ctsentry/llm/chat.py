"""Conversations out of reply trees, in a chat template that no text can break.

Messages point to the one they answer. Joining every message with the one its
pointer leads to doubles the reach of all pointers at once, so the paths from
all leaves to their roots are complete after as many joins as the longest path
has binary digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ctsentry.functions.ranking import first_per_key
from ctsentry.session import checkpoint_dir

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What starts a control string of this and other common templates, after its first character.
_CONTROL = r"(\||/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    """``text`` with one more backslash after the first character of every control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2$3")


def chains(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Rows of plain conversations as reply trees: each answers the one before it.

    Adds ``tree_id``, ``message_id``, ``parent_id`` and an empty ``score``.
    """
    place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return (rows.withColumn("message_id", place)
                .select(F.col(key).alias("tree_id"), "message_id",
                        F.when(F.col("message_id") > 1, F.col("message_id") - 1)
                        .alias("parent_id"), "role", "text", F.lit(0.0).alias("score")))


def leaf_paths(nodes: DataFrame) -> DataFrame:
    """``(leaf, node, above)`` for each node between a leaf and its root, both included.

    ``nodes`` holds ``node`` and ``parent``; a parent that is missing makes a root.
    ``above`` counts steps from the leaf. Replies that run in a circle have no
    root, and are left out with all that answers them.
    """
    known = nodes.select(F.col("node").alias("parent"))
    ups = (nodes.join(known, "parent", "left_semi").select("node", F.col("parent").alias("up"))
                .checkpoint())
    answered = ups.select(F.col("up").alias("node"))
    paths = (nodes.select("node").join(answered, "node", "left_anti")
                  .select(F.col("node").alias("leaf"), "node", F.lit(0).alias("above"))
                  .checkpoint())
    step, links = 1, ups.count()
    while left := ups.limit(1).count():
        if step > links:
            break
        longer = (paths.join(ups, "node")
                       .select("leaf", F.col("up").alias("node"), F.col("above") + step))
        paths = paths.union(longer).checkpoint()
        further = ups.toDF("up", "next")
        ups = ups.join(further, "up").select("node", F.col("next").alias("up")).checkpoint()
        step *= 2
    if left:
        endless = paths.join(ups, "node", "left_semi").select("leaf").distinct()
        paths = paths.join(endless, "leaf", "left_anti")
    return paths


def format_reply_trees(messages: DataFrame, branches: int = 4) -> DataFrame:
    """One conversation for each of the best ``branches`` paths of every reply tree.

    ``messages`` holds ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text``
    and ``score``. Paths from root to leaf rank by their mean score, then by the
    leaf's id. Repeated ids count once, null roles and texts as empty, null
    scores as 0; null ids are ids like any other.

    Gives ``tree_id``, ``branch_rank``, ``formatted`` and its ``segments``: in order, the
    strings that make it up, with ``trained`` true for assistant texts alone.
    """
    checkpoint_dir(messages.sparkSession)
    rows = first_per_key(
        messages.select(F.struct("tree_id", "message_id").alias("node"),
                        F.when(F.col("parent_id").isNotNull(),
                               F.struct("tree_id", F.col("parent_id").alias("message_id")))
                        .alias("parent"),
                        F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce("score", F.lit(0.0)).alias("score")),
        ["node"], [F.col("parent"), F.col("role"), F.col("text")])
    paths = leaf_paths(rows.select("node", "parent"))
    ranked = (paths.join(rows.select("node", "score"), "node")
                   .groupBy("leaf").agg(F.avg("score").alias("score")))
    best = Window.partitionBy("leaf.tree_id").orderBy(F.desc("score"), "leaf.message_id")
    chosen = (ranked.withColumn("branch_rank", F.row_number().over(best))
                    .filter(F.col("branch_rank") <= branches).select("leaf", "branch_rank"))
    turns = (paths.join(chosen, "leaf").join(rows.select("node", "role", "text"), "node")
                  .groupBy("leaf", "branch_rank")
                  .agg(F.sort_array(F.collect_list(F.struct(
                      (-F.col("above")).alias("place"), "role", "text"))).alias("turns")))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        _segment(F.concat(F.lit(START), escape(t["role"]), F.lit(MIDDLE))),
        _segment(escape(t["text"]), t["role"] == "assistant"), _segment(F.lit(END)))))
    return (turns.select(F.col("leaf.tree_id").alias("tree_id"), "branch_rank",
                         segments.alias("segments"))
                 .withColumn("formatted", F.array_join("segments.text", "")))


def _segment(text: Column, trained: Column | None = None) -> Column:
    return F.struct(text.alias("text"),
                    (F.lit(False) if trained is None else trained).alias("trained"))


def read_turns(formatted: Column) -> Column:
    """The turns ``(role, text)`` of a formatted conversation."""
    turn = F.lit(rf"(?s)\Q{START}\E(.*?)\Q{MIDDLE}\E(.*?)\Q{END}\E")
    return F.transform(
        F.arrays_zip(F.regexp_extract_all(formatted, turn, F.lit(1)).alias("role"),
                     F.regexp_extract_all(formatted, turn, F.lit(2)).alias("text")),
        lambda t: F.struct(unescape(t["role"]).alias("role"), unescape(t["text"]).alias("text")))
