"""Turn reply trees into training conversations, with a loss mask, and read them back.

A reply tree has one row per message: ``tree_id``, ``node_id``, ``parent_id``
(null at a root), ``role``, ``text`` and ``score``.  Every leaf ends one
root-to-leaf branch.  Branches are ranked by the sum of their scores and the
best of each tree are formatted, one conversation each.

Ancestors are found by self-joins that double their reach, so a thread of n
messages takes log2(n) joins.

Defined cases: a null role or text counts as empty and a null score as 0; a
parent that does not exist makes its child a root; messages whose parents form
a cycle belong to no branch; equal scores prefer the smaller leaf id; of rows
that repeat a node id one is kept; an empty table gives an empty result.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.llm.scratch import stored

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"

#: Strings with which chat templates steer a model; inside a text they are escaped.
CONTROL_STRINGS = (
    "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>",
    "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
)

_BREAK = "([<\\[])(?=" + "|".join(sorted({re.escape(c[1:]) for c in CONTROL_STRINGS})) + ")"


def escape(text: Column) -> Column:
    """Break every control string with a backslash; backslashes are doubled."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), _BREAK, r"$1\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`: a backslash stands for the character after it."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages of each tree's best ``branches`` root-to-leaf branches.

    Returns ``tree_id, leaf_id, depth`` (1 at the root), ``role, text``.
    """
    nodes = stored(
        messages.select("tree_id", "node_id", "parent_id", "role", "text", "score").dropDuplicates(["tree_id", "node_id"]),
        "messages",
    )
    parents = nodes.select("tree_id", F.col("node_id").alias("parent_id"), F.lit(True).alias("known"))
    jump = stored(
        nodes.join(parents, ["tree_id", "parent_id"], "left").select(
            "tree_id",
            "node_id",
            F.when(F.col("known"), F.col("parent_id")).alias("up"),
            F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"),
            F.lit(1).cast("long").alias("depth"),
        ),
        "replies",
    )
    largest = nodes.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    jumps = [jump]
    while (1 << (len(jumps) - 1)) <= largest and not jump.where("up IS NOT NULL").isEmpty():
        above = jump.select(
            "tree_id", F.col("node_id").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("depth").alias("further")
        )
        moved = (
            jump.where("up IS NOT NULL")
            .join(above, ["tree_id", "up"])
            .select(
                "tree_id",
                "node_id",
                F.col("next").alias("up"),
                (F.col("total") + F.col("more")).alias("total"),
                (F.col("depth") + F.col("further")).alias("depth"),
            )
        )
        jump = stored(moved.unionByName(jump.where("up IS NULL")), "replies")
        jumps.append(jump)
    rooted = jump.where("up IS NULL").select("tree_id", "node_id", "total", "depth")
    replied = jumps[0].where("up IS NOT NULL").select("tree_id", F.col("up").alias("node_id"))
    ranking = Window.partitionBy("tree_id").orderBy(F.desc("total"), "node_id")
    path = (
        rooted.join(replied, ["tree_id", "node_id"], "left_anti")
        .withColumn("place", F.row_number().over(ranking))
        .where(F.col("place") <= branches)
        .select("tree_id", F.col("node_id").alias("leaf_id"), "node_id")
    )
    # Every distance above the leaf is one sum of different powers of two.
    for step in reversed(jumps):
        higher = path.join(step.where("up IS NOT NULL").select("tree_id", "node_id", "up"), ["tree_id", "node_id"])
        # Stored, as each step reads the last one twice.
        path = stored(path.unionByName(higher.select("tree_id", "leaf_id", F.col("up").alias("node_id"))), "path")
    return (
        path.join(rooted.select("tree_id", "node_id", "depth"), ["tree_id", "node_id"])
        .join(nodes.select("tree_id", "node_id", "role", "text"), ["tree_id", "node_id"])
        .select("tree_id", "leaf_id", "depth", "role", "text")
    )


def format_branches(branches: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format each branch as one conversation.

    Returns ``tree_id, leaf_id, formatted`` and ``loss_spans``: start and length,
    in characters of ``formatted``, of each text of ``trained_role``.
    """
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(TURN_START), F.regexp_replace(escape(role), "\n", "\\\\\n"), F.lit("\n"))
    turns = branches.select(
        "tree_id", "leaf_id", "depth", (role == trained_role).alias("trained"), head.alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"),
    )
    conversation = Window.partitionBy("tree_id", "leaf_id").orderBy("depth")
    size = F.length("head") + F.length("body") + len(TURN_END)
    start = F.sum(size.cast("long")).over(conversation) - F.length("body") - len(TURN_END)
    span = F.struct(start.alias("start"), F.length("body").cast("long").alias("length"))
    grouped = (
        turns.withColumn("span", span)
        .groupBy("tree_id", "leaf_id")
        .agg(F.array_sort(F.collect_list(F.struct("depth", "head", "body", "trained", "span"))).alias("turns"))
    )
    return grouped.select(
        "tree_id",
        "leaf_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END))), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: t["span"]).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of (role, text)."""
    turn = r"(?s)^<\|im_start\|>([^\\\n]*(?:\\.[^\\\n]*)*)\n(.*)$"
    parts = F.split(formatted, re.escape(TURN_END))
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda p: F.struct(
            unescape(F.regexp_extract(p, turn, 1)).alias("role"), unescape(F.regexp_extract(p, turn, 2)).alias("text")
        ),
    )


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order, with nothing between."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), ""
    )


def conversation_messages(conversations: DataFrame) -> DataFrame:
    """Rows ``conv_id, turn, role, text`` as messages that each reply to the one before."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        F.col("conv_id").alias("tree_id"),
        F.row_number().over(order).cast("long").alias("node_id"),
        "role",
        "text",
    ).select(
        "tree_id",
        "node_id",
        F.when(F.col("node_id") > 1, F.col("node_id") - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def formatted_conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format whole conversations and report what reading them back gives.

    One row per ``conv_id``: turns, their digest, the text under the loss mask
    (characters and digest), and the length of the formatted conversation.
    """
    done = format_branches(reply_branches(conversation_messages(conversations)))
    turns = parse_turns(F.col("formatted"))
    told = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.withColumn("loss_text", masked_text(F.col("formatted"), F.col("loss_spans"))).select(
        F.col("tree_id").alias("conv_id"),
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
