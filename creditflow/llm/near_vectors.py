"""Find near-duplicate embeddings by refining a neighbour graph.

Every vector keeps lists of its nearest known neighbours.  The lists start from
random blocks of vectors on the same side of several planes; then neighbours of
a common neighbour are compared with each other, round after round, until the
lists hardly change.  Neighbours above the threshold are links, and links make
components.

A vector has one list for its own component and one for all others, so that many
close copies leave room for a weaker link to another group.  Every link seen
between two components joins them, whether a list has room for it or not; what
was joined then moves to the list of the own component, and the search goes on
until it joins nothing more.  Only nodes with a new neighbour, or one whose component
changed, are looked at again.

Then an audit compares sample vectors with all others, and the graph is built on from
more blocks, until a whole turn joins nothing and the audit finds no missed link.  In
every turn the lists of other components may be twice as long where they are saturated:
full of neighbours so close below the threshold that a link may hide behind them.
Links are finally counted over the whole component.

Equal vectors are one node of the graph with a count.

Defined cases: vectors that :func:`~creditflow.llm.vectors.usable_vectors`
leaves out have no links; of rows that repeat an id one vector counts; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count as counted

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.llm.components import connected_components
from creditflow.llm.scratch import stored
from creditflow.llm.vectors import matrix, runs, small_batches, usable_vectors

LIST_LENGTH = 8
#: A full list whose last neighbour is at most this far below the threshold is saturated.
SATURATED_WITHIN = 0.05
BLOCK_VECTORS = 512
PLANE_SETS = 4
#: Vectors that the audit compares with all others, at least; more in large tables.
AUDITED = 200
#: Vectors of a component that are counted together; a task holds two slices.
SLICE_VECTORS = 4096

#: Kinds of pairs: neighbours in different components or in one, and two components that a link joins.
OUTSIDE, INSIDE, JOINED = 0, 1, 2

_PAIRS = "a long, b long, similarity double, kind int"


def _pairs(a, b, similarity, kind: int) -> pa.RecordBatch:
    columns = [pa.array(a), pa.array(b), pa.array(similarity), pa.array(np.full(len(a), kind, dtype=np.int32))]
    return pa.RecordBatch.from_arrays(columns, names=["a", "b", "similarity", "kind"])


def _groups(linked: np.ndarray) -> np.ndarray:
    """Least reachable row of every row of a boolean adjacency matrix."""
    label = np.arange(len(linked))
    while True:
        lower = np.where(linked, label[None, :], len(linked)).min(1)
        lower = np.minimum(lower, label)[lower.clip(max=len(linked) - 1)]
        if (lower == label).all():
            return label
        label = lower


def _best(ids: np.ndarray, similar: np.ndarray, floor: np.ndarray | float) -> tuple:
    """Each row's ``LIST_LENGTH`` most similar others above its ``floor``."""
    most = min(LIST_LENGTH, len(ids) - 1)
    at = np.argpartition(-similar, most - 1, axis=1)[:, :most].ravel()
    rows = np.repeat(np.arange(len(ids)), most)
    keep = similar[rows, at] > (floor[rows] if isinstance(floor, np.ndarray) else floor)
    return ids[rows[keep]], ids[at[keep]], similar[rows[keep], at[keep]]


def _compared(ids, component, unit, threshold: float, inner=-2.0, outer=-2.0) -> Iterator[pa.RecordBatch]:
    """Compare some vectors with each other: their neighbours of both kinds, and the components that links join."""
    similar = unit @ unit.T
    inside = component[:, None] == component[None, :]
    linked = similar >= threshold
    if (linked & ~inside).any():
        group = _groups(linked | inside)
        inside = group[:, None] == group[None, :]
        a, b = component, component[group]
        joined = np.unique(np.stack([a[a != b], b[a != b]], axis=1), axis=0)
        yield _pairs(joined[:, 0], joined[:, 1], np.ones(len(joined)), JOINED)
    np.fill_diagonal(similar, -2)
    yield _pairs(*_best(ids, np.where(inside, -2, similar), outer), OUTSIDE)
    if inside.sum() > len(ids):
        yield _pairs(*_best(ids, np.where(inside, similar, -2), inner), INSIDE)


def _block_neighbours(placed: DataFrame, count: int, seeds: range, threshold: float) -> DataFrame:
    """Neighbours within random blocks, and the components that links in them join."""
    bits = max(0, int(np.ceil(np.log2(max(1, count) / BLOCK_VECTORS))))

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = matrix(batch.column(2))
            for seed in seeds:
                planes = np.random.default_rng(seed).normal(size=(unit.shape[1], bits))
                side = (unit @ planes > 0) @ (1 << np.arange(bits, dtype=np.int64)) if bits else np.zeros(len(unit), dtype=np.int64)
                columns = [pa.array(np.full(len(unit), seed)), pa.array(side.astype(np.int64)), *batch.columns]
                yield pa.RecordBatch.from_arrays(columns, names=["planes", "side", "node", "component", "unit"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, 2, BLOCK_VECTORS):
            if block.num_rows > 1:
                yield from _compared(block.column(2).to_numpy(), block.column(3).to_numpy(), matrix(block.column(4)), threshold)

    # Ranges, not hashes: a side that holds very many vectors is spread over several tasks.
    order = ("planes", "side", F.xxhash64("planes", "node"))
    return (
        placed.select("node", "component", "unit")
        .mapInArrow(sides, "planes long, side long, node long, component long, unit array<double>")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(compare, _PAIRS)
    )


def _shortened(pairs: DataFrame, longest: int, close: float) -> DataFrame:
    """Keep every node's ``LIST_LENGTH`` nearest known neighbours of either kind, and all joined components.

    In other components, up to ``longest`` neighbours with a similarity of ``close`` stay.
    """
    nearest = Window.partitionBy("a", "kind").orderBy(F.desc("similarity"), "b")
    distinct = pairs.groupBy("a", "b", (F.col("kind") == JOINED).alias("joined")).agg(
        F.max("similarity").alias("similarity"), F.max("kind").alias("kind"), F.min("new").alias("new")
    )
    ranked = distinct.withColumn("place", F.row_number().over(nearest))
    more = (F.col("kind") == OUTSIDE) & (F.col("similarity") >= close) & (F.col("place") <= longest)
    return ranked.where(F.col("joined") | (F.col("place") <= LIST_LENGTH) | more).select("a", "b", "similarity", "kind", "new")


def _refined(placed: DataFrame, pairs: DataFrame, turn: int, threshold: float, longest: int, close: float) -> DataFrame:
    """Compare every node that has a new neighbour, and its neighbours, with each other and update their lists."""
    lists = pairs.where(F.col("kind") != JOINED)

    def floor(kind: int, longest: int):
        own = F.when(F.col("kind") == kind, F.col("similarity"))
        full = F.when(F.count(own) >= longest, F.min(own)).when(F.count(own) >= LIST_LENGTH, F.least(F.min(own), F.lit(close)))
        return full.otherwise(-2.0)

    floors = lists.groupBy(F.col("a").alias("node")).agg(
        floor(INSIDE, LIST_LENGTH).alias("inner"), floor(OUTSIDE, longest).alias("outer")
    )
    # Of the nodes that list a node, others take part in every turn.
    some = Window.partitionBy("b", "kind").orderBy(F.xxhash64("a", "b", F.lit(turn)))
    back = lists.withColumn("place", F.row_number().over(some)).where(F.col("place") <= LIST_LENGTH)
    around = (
        lists.select(F.col("a").alias("centre"), F.col("b").alias("node"))
        .unionByName(back.select(F.col("b").alias("centre"), F.col("a").alias("node")))
        .unionByName(placed.select(F.col("node").alias("centre"), "node"))
        .distinct()
    )
    changed = lists.where("new = 1").select(F.explode(F.array("a", "b")).alias("centre")).distinct()
    around = around.join(changed, "centre", "left_semi")
    known = placed.join(floors, "node", "left").select(
        "node", "component", "unit", F.coalesce("inner", F.lit(-2.0)).alias("inner"), F.coalesce("outer", F.lit(-2.0)).alias("outer")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, 1):
            if group.num_rows > 1:
                ids, component, inner, outer = (group.column(i).to_numpy() for i in range(1, 5))
                yield from _compared(ids, component, matrix(group.column(5)), threshold, inner, outer)

    found = (
        around.join(known, "node")
        .select("centre", "node", "component", "inner", "outer", "unit")
        .repartition("centre")
        .sortWithinPartitions("centre")
        .mapInArrow(compare, _PAIRS)
    )
    return _shortened(pairs.withColumn("new", F.lit(0)).unionByName(found.withColumn("new", F.lit(1))), longest, close)


def _merged(placed: DataFrame, joined: DataFrame) -> DataFrame:
    """``placed`` with the least component of those that ``joined (a, b)`` connects, and whether it is another now."""
    merged = connected_components(joined).select(F.col("node").alias("component"), F.col("component").alias("merged"))
    return stored(
        placed.join(merged, "component", "left").select(
            "node",
            "copies",
            "unit",
            F.coalesce("merged", "component").alias("component"),
            F.coalesce(F.col("merged") != F.col("component"), F.lit(False)).alias("moved"),
        ),
        "placed",
    )


def _sorted_out(lists: DataFrame, placed: DataFrame) -> DataFrame:
    """Neighbours by whether they are in one component now; those that moved count as new."""
    a = placed.select(F.col("node").alias("a"), F.col("component").alias("of_a"))
    b = placed.select(F.col("node").alias("b"), F.col("component").alias("of_b"), "moved")
    kind = F.when(F.col("of_a") == F.col("of_b"), INSIDE).otherwise(OUTSIDE)
    new = F.when(F.col("moved"), 1).otherwise(F.col("new")).alias("new")
    return stored(lists.join(a, "a").join(b, "b").select("a", "b", "similarity", kind.alias("kind"), new), "lists")


def _missed_links(placed: DataFrame, count: int, attempt: int, threshold: float) -> DataFrame:
    """Pairs of components that a link of any sample vector joins.

    Every attempt has a sample of its own, as the links of an earlier one are known.
    """
    size = max(AUDITED, int(8 * count**0.5))
    sample = placed.orderBy(F.xxhash64("node", F.lit(attempt))).limit(size).select("component", "unit").toArrow()
    shared = placed.sparkSession.sparkContext.broadcast(sample)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        component, asked = shared.value["component"].to_numpy(), matrix(shared.value["unit"].combine_chunks())
        for batch in small_batches(batches, 1 + 4_000_000 // max(1, len(asked))):
            own = batch.column(0).to_numpy()
            a, b = np.nonzero((matrix(batch.column(1)) @ asked.T >= threshold) & (own[:, None] != component))
            joined = np.unique(np.stack([own[a], component[b]], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(joined[:, 0]), pa.array(joined[:, 1])], names=["a", "b"])

    return stored(placed.select("component", "unit").mapInArrow(compare, "a long, b long").distinct(), "audit")


def _slice_pairs(placed: DataFrame) -> DataFrame:
    """Cut components into slices and bring every two slices of one together under a key of their own."""
    slices = (
        placed.groupBy("component")
        .agg(F.count("*").alias("size"))
        .where("size > 1")
        .select("component", F.ceil(F.col("size") / F.lit(SLICE_VECTORS)).cast("int").alias("slices"))
    )
    own = F.pmod(F.xxhash64("node"), "slices").cast("int").alias("own")
    other = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other")
    return (
        placed.join(slices, "component")
        .select("component", own, other, "node", "copies", "unit")
        .select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "copies", "unit")
    )


def _link_counts(placed: DataFrame, threshold: float) -> DataFrame:
    """Vectors linked directly to each node of ``placed (component, node, copies, unit)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in runs(batches, 3):
            high, own = pair.column(2)[0].as_py(), pair.column(3).to_numpy()
            ids, copies, unit = pair.column(4).to_numpy(), pair.column(5).to_numpy(), matrix(pair.column(6))
            low, links = own == pair.column(1)[0].as_py(), np.zeros(len(ids), dtype=np.int64)
            ones, others = np.flatnonzero(low), np.flatnonzero(own == high)
            for some in np.array_split(ones, len(ones) // 512 + 1):
                linked = unit[some] @ unit[others].T >= threshold
                links[some] += linked @ copies[others]
                if not low.all():
                    links[others] += copies[some] @ linked
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links)], names=["node", "links"])

    return (
        _slice_pairs(placed)
        .repartition("component", "low", "high")
        .sortWithinPartitions("component", "low", "high")
        .mapInArrow(count, "node long, links long")
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )


def near_duplicate_vectors(table: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link all pairs of ``table (vec_id, embedding, ...)`` with at least this cosine similarity.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links) and ``kept``
    (whether that is its own).
    """
    vectors = usable_vectors(table).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    classes = vectors.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    unit = F.transform("vector", lambda x: x / F.col("length"))
    nodes = stored(classes.withColumn("length", length).select("node", "copies", "vector", unit.alias("unit")), "nodes")
    placed = nodes.select("node", "copies", "unit", F.col("node").alias("component"))
    count, lists, turns = nodes.count(), None, counted()
    close = threshold - SATURATED_WITHIN
    for attempt in counted():
        longest, settled = LIST_LENGTH << attempt, attempt > 0
        seeds = range(attempt * PLANE_SETS, (attempt + 1) * PLANE_SETS)
        # Later turns look again only around neighbours close enough to lead to a missed link.
        new = F.col("similarity") >= (close if attempt else -2.0)
        found = _block_neighbours(placed, count, seeds, threshold).withColumn("new", new.cast("int"))
        pairs = stored(_shortened(found if lists is None else found.unionByName(lists), longest, close), "lists")
        while True:
            joined, lists = pairs.where(F.col("kind") == JOINED), pairs.where(F.col("kind") != JOINED)
            merging = not joined.isEmpty()
            if merging:
                settled = False
                placed = _merged(placed, joined)
                lists = _sorted_out(lists, placed)
            elif pairs.where("new = 1").count() <= 0.01 * LIST_LENGTH * count:
                break
            pairs = stored(_refined(placed, lists, next(turns), threshold, longest, close), "lists")
        missed = _missed_links(placed, count, attempt, threshold)
        if not missed.isEmpty():
            placed = _merged(placed, missed)
            lists = _sorted_out(lists, placed)
        elif settled:
            break
    counts = _link_counts(placed, threshold)
    links = (
        nodes.select("node", "vector", "copies")
        .join(placed.select("node", "component"), "node")
        .join(counts, "node", "left")
        .select("vector", "component", (F.coalesce("links", "copies") - 1).alias("links"))
    )
    found = vectors.join(links, "vector").select("vec_id", "component", "links")
    return table.select(F.col("vec_id").cast("long").alias("vec_id")).join(found, "vec_id", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"),
    )
