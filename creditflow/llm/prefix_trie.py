"""The trie of conversation beginnings, with the work that sharing prefixes saves.

A node is a distinct sequence of first turns; its members are the conversations
that begin with it.  Prefixes are told apart by 128-bit digests, each made of the
digest before it and that of the next turn, so texts are read once and never
shuffled.

Subtrees are summed up shard by shard.  A shard numbers its nodes with a minimal
perfect hash, checks the full digest at each slot, scatters the counts into flat
arrays and adds every depth, deepest first, to its parents' slots.  A subtree lies
whole in one shard unless it may be larger than a shard; the few nodes above such
subtrees are summed up last, from their children's totals.  Both the shards and
those nodes grow with the square root of all turns at most.

Defined cases: a null role or text counts as empty; turns are ordered by number,
null first, equal numbers by a digest of role and text; repeated rows are turns of
their own; rows without conv_id are left out; texts of any length are read whole; an
empty table gives an empty trie; other columns, whatever their names, are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b, sha256
from itertools import chain
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.llm.hashing import mix
from creditflow.llm.scratch import stored
from creditflow.llm.token_store import PerfectHash
from creditflow.llm.vectors import runs

#: A subtree that may have more nodes than this, or than the square root of all turns, is split.
SHARD_NODES = 1000

#: So many successive conversation ids are joined before they are digested.
IDS_TOGETHER = 4096

#: Digest of the node without turns, as two 64-bit halves.
ROOT = (0, 0)

_STEP_SCHEMA = "conv_id long, depth long, node_a long, node_b long, parent_a long, parent_b long, words long, below long"
_NODE_SCHEMA = (
    "node_a long, node_b long, parent_a long, parent_b long, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long"
)


@dataclass
class PrefixTrie:
    """``nodes`` has one row per node; ``ends`` one per conversation with its last node.

    Nodes are named by ``node_a, node_b``.  ``conv_id`` is the smallest member,
    ``parent_conv_id`` that of the parent (null at the root), ``n_leaves`` and
    ``saved_tokens`` are sums over the subtree: childless nodes, and the words of each
    node's last text times the members that need not read it again.
    """

    nodes: DataFrame
    ends: DataFrame


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in order to the nodes that their conversations pass."""
    root = np.array(ROOT, dtype="<i8").tobytes()
    node = root
    for batch in batches:
        conv_id, place, size, turn, words = batch.columns
        parents, nodes = [], []
        for depth, digest in zip(place.to_pylist(), turn.to_pylist()):
            parents.append(root if depth == 1 else node)
            node = blake2b(parents[-1] + digest, digest_size=16).digest()
            nodes.append(node)
        halves = [np.frombuffer(b"".join(some), "<i8").reshape(-1, 2)[:, half] for some in (nodes, parents) for half in (0, 1)]
        below = size.to_numpy() - place.to_numpy()
        arrays = [conv_id, place, *(pa.array(h.copy()) for h in halves), words, pa.array(below)]
        yield pa.RecordBatch.from_arrays(arrays, names=[f.split()[0] for f in _STEP_SCHEMA.split(", ")])


def _conversation_steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and node on its way, the root included.

    ``below`` is how many turns of the conversation follow.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digests = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.unhex(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256)).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    conversation = Window.partitionBy("conv_id")
    placed = digests.select(
        "conv_id",
        F.row_number().over(conversation.orderBy("turn", "digest")).cast("long").alias("place"),
        F.count("*").over(conversation).alias("size"),
        "digest",
        "words",
    )
    below_root = placed.sortWithinPartitions("conv_id", "place").mapInArrow(_steps, _STEP_SCHEMA)
    sizes = digests.groupBy("conv_id").agg(F.count("*").alias("size"))
    no_parent = F.lit(None).cast("long")
    at_root = conversations.join(sizes, "conv_id", "left").select(
        "conv_id",
        F.lit(0).cast("long").alias("depth"),
        *(F.lit(half).cast("long").alias(name) for half, name in zip(ROOT, ("node_a", "node_b"))),
        no_parent.alias("parent_a"),
        no_parent.alias("parent_b"),
        F.lit(0).cast("long").alias("words"),
        F.coalesce("size", F.lit(0)).alias("below"),
    )
    return below_root.unionByName(at_root)


def _slots(a: np.ndarray, b: np.ndarray) -> tuple[PerfectHash, np.uint64]:
    """A minimal perfect hash of distinct (a, b), and the seed that keeps their 64-bit keys apart."""
    seed = 0
    while True:
        keys = _keys(a, b, seed)
        if len(np.unique(keys)) == len(keys):
            return PerfectHash.build(keys), seed
        seed += 1


def _keys(a: np.ndarray, b: np.ndarray, seed: int) -> np.ndarray:
    return (a.view(np.uint64) ^ mix(b.view(np.uint64) + np.uint64(seed))).view(np.int64)


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards of nodes to the totals of their subtrees.

    Children and totals from other shards come with the nodes.
    """
    for rows in runs(batches, 1):
        columns = {name: rows.column(name).to_numpy(zero_copy_only=False) for name in rows.schema.names}
        has_parent = ~rows.column("parent_a").is_null().to_numpy(zero_copy_only=False)
        a, b = columns["node_a"], columns["node_b"]
        index, seed = _slots(a, b)
        slot_of = index.numbers(_keys(a, b, seed))
        row_at = np.empty(len(a), np.int64)
        row_at[slot_of] = np.arange(len(a))
        at = {name: values[row_at] for name, values in columns.items() if not name.startswith("parent")}
        # The parent's slot, -1 where the digest stored there is another: the parent is in no slot here.
        up = np.full(len(a), -1)
        pa_, pb_ = (rows.column(n).fill_null(0).to_numpy()[row_at] for n in ("parent_a", "parent_b"))
        parent = index.numbers(_keys(pa_, pb_, seed))
        known = has_parent[row_at] & (parent >= 0)
        known[known] = (at["node_a"][parent[known]] == pa_[known]) & (at["node_b"][parent[known]] == pb_[known])
        up[known] = parent[known]

        children = at["n_children"] + np.bincount(up[known], minlength=len(a))
        leaves = at["n_leaves"] + (children == 0)
        saved = at["saved_tokens"] + (at["n_convs"] - 1) * at["words"]
        deepest_first = np.flatnonzero(known)[np.argsort(-at["depth"][known], kind="stable")]
        ends = np.flatnonzero(np.diff(at["depth"][deepest_first])) + 1
        for some in np.split(deepest_first, ends):
            np.add.at(leaves, up[some], leaves[some])
            np.add.at(saved, up[some], saved[some])
        yield pa.RecordBatch.from_arrays(
            [
                *(pa.array(at[n]) for n in ("node_a", "node_b")),
                *(pa.array(p, mask=~has_parent[row_at]) for p in (pa_, pb_)),
                *(pa.array(at[n]) for n in ("conv_id", "depth")),
                pa.array(at["conv_id"][up], mask=~known),
                *(pa.array(v) for v in (at["n_convs"], children, leaves, saved)),
            ],
            names=[f.split()[0] for f in _NODE_SCHEMA.split(", ")],
        )


_SUMMED = ("node_a", "node_b", "parent_a", "parent_b", "conv_id", "depth", "words", "n_convs", "n_children", "n_leaves", "saved_tokens")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_nodes: int = SHARD_NODES) -> PrefixTrie:
    """The trie of ``turns (conv_id, turn, role, text, ...)``.

    ``conversations (conv_id)`` may add conversations without turns.
    """
    spark = turns.sparkSession
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    ids = ids.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
    steps = stored(_conversation_steps(turns, ids), "steps")
    nodes = stored(
        steps.groupBy("node_a", "node_b").agg(
            F.max("parent_a").alias("parent_a"),
            F.max("parent_b").alias("parent_b"),
            F.min("conv_id").alias("conv_id"),
            F.max("depth").alias("depth"),
            F.max("words").alias("words"),
            F.count("*").alias("n_convs"),
            F.sum("below").alias("below"),
            *(F.lit(0).cast("long").alias(n) for n in ("n_children", "n_leaves", "saved_tokens")),
        ),
        "nodes",
    )
    total = nodes.where("depth = 0").agg(F.max("below")).first()[0] or 0
    largest = max(shard_nodes, isqrt(total))
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // largest))

    # The turns that follow in all members bound a subtree's nodes, and never grow on the way down.
    upper = nodes.where(F.col("below") > largest)
    key = ["node_a", "node_b"]
    tops = (
        steps.join(upper.select(key), key, "left_anti")
        .groupBy("conv_id")
        .agg(F.min(F.struct("depth", "node_a", "node_b")).alias("top"))
        .select("conv_id", F.pmod(F.xxhash64("top.node_a", "top.node_b"), F.lit(shards)).alias("shard"))
    )
    lower = stored(
        nodes.where(F.col("below") <= largest)
        .join(tops, "conv_id")
        .select("shard", *_SUMMED)
        .repartition(shards, "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(_sum_up, _NODE_SCHEMA),
        "subtrees",
    )
    from_below = (
        lower.where("parent_conv_id IS NULL AND depth > 0")
        .groupBy(F.col("parent_a").alias("node_a"), F.col("parent_b").alias("node_b"))
        .agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    )
    sums = ("n_children", "n_leaves", "saved_tokens")
    summed_upper = (
        upper.drop(*sums)
        .join(from_below, key, "left")
        .select(F.lit(0).alias("shard"), *(F.coalesce(n, F.lit(0)).alias(n) if n in sums else n for n in _SUMMED))
        .repartition(1)
        .mapInArrow(_sum_up, _NODE_SCHEMA)
    )
    above = upper.select(F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"), F.col("conv_id").alias("upper_conv_id"))
    placed = lower.join(above, ["parent_a", "parent_b"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "upper_conv_id"))
    columns = ("node_a", "node_b", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    return PrefixTrie(placed.select(*columns).union(summed_upper.select(*columns)), steps.where("below = 0").select("node_a", "node_b", "conv_id"))


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of lists, sorted by node and place, to one SHA-256 per node; no list is held whole."""
    node, digest = None, None
    for batch in chain(batches, [None]):
        done = []
        for a, b, ids in zip(*(batch.column(n).to_pylist() for n in ("node_a", "node_b", "ids"))) if batch else [(None, None, "")]:
            if node == (a, b):
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))], names=["node_a", "node_b", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """``node_a, node_b, ends_sha256``: digest of the ascending, comma-joined ids that end at each node."""
    part = F.floor(F.col("conv_id") / IDS_TOGETHER)
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    return (
        ends.groupBy("node_a", "node_b", part.alias("part"))
        .agg(ids.alias("ids"))
        .repartition("node_a", "node_b")
        .sortWithinPartitions("node_a", "node_b", "part")
        .mapInArrow(_digest_ids, "node_a long, node_b long, ends_sha256 string")
    )


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie, each with a digest of the conversations that end there."""
    trie = prefix_trie(turns, conversations)
    return (
        trie.nodes.join(end_digests(trie.ends), ["node_a", "node_b"], "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
        .drop("node_a", "node_b")
    )
