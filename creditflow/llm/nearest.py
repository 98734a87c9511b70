"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample and then indexes every vector.  A query
visits leaves best-bin-first: a priority queue always opens the node whose
centre is nearest.  How many leaves to visit is calibrated: visits widen until
sample queries find the wanted share of their true neighbours.

Defined cases: vectors that :func:`~creditflow.llm.vectors.usable_vectors`
leaves out are neither searched nor found; equal distances prefer the smaller
id; rows that repeat an id with the same vector count once; a query with fewer
than ``k`` candidates gets them all; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.llm.scratch import stored
from creditflow.llm.vectors import matrix, runs, usable_vectors

#: Vectors that the tree is fitted and calibrated on, at most.
SAMPLE_VECTORS = 20_000
BRANCHES = 8
LEAF_SAMPLE = 100
#: Vectors of one leaf that are searched together.
BLOCK_VECTORS = 4096


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


@dataclass
class MeansTree:
    """Nodes of the tree: centres of their children, and the leaf number of leaves."""

    centres: list[np.ndarray | None] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)
    leaves: int = 0

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int = 7) -> "MeansTree":
        tree, rng = cls(), np.random.default_rng(seed)
        tree._grow(sample, rng)
        return tree

    def _grow(self, sample: np.ndarray, rng: np.random.Generator) -> int:
        node = len(self.leaf)
        self.centres.append(None)
        self.children.append([])
        self.leaf.append(-1)
        if len(sample) > LEAF_SAMPLE:
            centres = sample[rng.choice(len(sample), BRANCHES, replace=False)]
            for _ in range(10):
                nearest = _squared(sample, centres).argmin(1)
                centres = np.stack([sample[nearest == c].mean(0) if (nearest == c).any() else centres[c] for c in range(BRANCHES)])
            nearest = _squared(sample, centres).argmin(1)
            if len(filled := np.unique(nearest)) > 1:
                self.centres[node] = centres[filled]
                self.children[node] = [self._grow(sample[nearest == c], rng) for c in filled]
                return node
        self.leaf[node] = self.leaves
        self.leaves += 1
        return node

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to: the nearest child at every level."""
        out, todo = np.zeros(len(vectors), dtype=np.int32), [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if self.leaf[node] >= 0:
                out[rows] = self.leaf[node]
            elif len(rows):
                nearest = _squared(vectors[rows], self.centres[node]).argmin(1)
                todo += [(child, rows[nearest == i]) for i, child in enumerate(self.children[node])]
        return out

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves in best-bin-first order."""
        found, queue = [], [(0.0, 0)]
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                found.append(self.leaf[node])
            else:
                for distance, child in zip(_squared(query[None], self.centres[node])[0], self.children[node]):
                    heapq.heappush(queue, (float(distance), child))
        return found


def calibrate(tree: MeansTree, sample: np.ndarray, k: int, recall: float, queries: int = 300) -> int:
    """Leaf visits after which sample queries have found ``recall`` of their ``k`` nearest."""
    if tree.leaves == 1 or len(sample) < 2:
        return 1
    asked = np.arange(0, len(sample), max(1, len(sample) // queries))
    distances = _squared(sample[asked], sample)
    distances[np.arange(len(asked)), asked] = np.inf
    k = min(k, len(sample) - 1)
    true = np.argpartition(distances, k - 1, axis=1)[:, :k]
    leaf, needed = tree.assign(sample), []
    for row, neighbours in zip(asked, true):
        place = np.empty(tree.leaves, dtype=np.int64)
        place[tree.visits(sample[row], tree.leaves)] = np.arange(1, tree.leaves + 1)
        needed.append(place[leaf[neighbours]])
    return int(np.quantile(np.concatenate(needed), recall, method="higher"))


def _nearest_in_block(queries: np.ndarray, query_ids, vectors: np.ndarray, ids: np.ndarray, k: int):
    """Rows (query, id, exact distance) of each query's ``k`` nearest in a block."""
    rough = _squared(queries, vectors)
    rough[query_ids[:, None] == ids[None, :]] = np.inf
    reach = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
    scale = (queries * queries).sum(1) + (vectors * vectors).sum(1).max()
    q, v = np.nonzero((rough <= (reach + 1e-9 * scale)[:, None]) & np.isfinite(rough))
    exact = np.sqrt(((queries[q] - vectors[v]) ** 2).sum(1))
    order = np.lexsort((ids[v], exact, q))
    q, v, exact = q[order], v[order], exact[order]
    keep = np.arange(len(q)) - np.searchsorted(q, q) < k
    return query_ids[q[keep]], ids[v[keep]], exact[keep]


def nearest_neighbours(
    table: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.97, sample_vectors: int = SAMPLE_VECTORS
) -> DataFrame:
    """The ``k`` nearest rows of ``table`` to every row of ``queries``, by Euclidean distance.

    Both have ``vec_id, embedding``; a row is never its own neighbour.  Returns
    ``query_id, rank`` (from 1), ``vec_id, score`` (the distance).
    """
    spark = table.sparkSession
    # Of vectors that are equal, only the k + 1 smallest ids can be among k nearest others.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    vectors = usable_vectors(table).distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    vectors = stored(vectors.drop("copy"), "vectors")
    asked = usable_vectors(queries).dropDuplicates(["vec_id"])
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_vectors).toArrow().combine_chunks()
    sample = matrix(sample["vector"].combine_chunks())
    tree = MeansTree.fit(sample)
    shared = spark.sparkContext.broadcast((tree, calibrate(tree, sample, k, recall)))  # bounded by the sample

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = shared.value[0].assign(matrix(batch.column(1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=["vec_id", "vector", "leaf"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, most = shared.value
        for batch in batches:
            leaves = [found.visits(q, most) for q in matrix(batch.column(1))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int32()))], names=["vec_id", "vector", "leaves"])

    indexed = stored(vectors.mapInArrow(index, "vec_id long, vector array<double>, leaf int"), "leaves")
    # One row per leaf of the bounded tree.
    blocks = F.broadcast(
        indexed.groupBy("leaf").agg(F.ceil(F.count("*") / F.lit(BLOCK_VECTORS)).cast("int").alias("blocks"))
    )
    members = indexed.join(blocks, "leaf").select(
        "leaf", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int").alias("block"), F.lit(0).alias("asks"), "vec_id", "vector"
    )
    visitors = (
        asked.mapInArrow(visit, "vec_id long, vector array<double>, leaves array<int>")
        .select("vec_id", "vector", F.explode("leaves").alias("leaf"))
        .join(blocks, "leaf")
        .select("leaf", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(1).alias("asks"), "vec_id", "vector")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, 2):
            asks, ids, rows = block.column(2).to_numpy() == 1, block.column(3).to_numpy(), matrix(block.column(4))
            for some in np.array_split(np.flatnonzero(asks), asks.sum() // 512 + 1):
                if len(some) and not asks.all():
                    found = _nearest_in_block(rows[some], ids[some], rows[~asks], ids[~asks], k)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["query_id", "vec_id", "score"])

    found = (
        members.unionByName(visitors)
        .repartition("leaf", "block")
        .sortWithinPartitions("leaf", "block")
        .mapInArrow(search, "query_id long, vec_id long, score double")
    )
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
