"""Group documents whose word n-gram sets have a high Jaccard similarity.

Documents with equal sets are one class.  A class can only be similar to another
if at least the similarity's share of its n-grams occurs elsewhere, so a first
pass over a hash-chosen part of all n-grams drops the classes that have too many
of their own.  The rest are joined in prefix trees:

1. Classes that agree in the least hash of their n-grams meet in small blocks,
   several times over with other hashes.  This joins groups of near copies of
   any size without comparing all their pairs.
2. What remains apart is completed exactly: similar sets share one of their
   rarest n-grams, so a class is compared with every block that holds such a
   class of another group.

Defined cases: a null or empty text, or one without words, has an empty set and
no links; a text of fewer than ``words_each`` words has one n-gram, all of it;
rows that repeat an id belong to one document; other columns are ignored; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.llm.components import connected_components
from creditflow.llm.hashing import SpanHasher, Words, mix, words
from creditflow.llm.prefix_tree import PrefixTree
from creditflow.llm.scratch import stored
from creditflow.llm.vectors import runs

#: Classes that meet in one tree, and how often each class meets others.
BLOCK_CLASSES = 256
MEETINGS = 3

_LINKS = "a long, b long"


def _sets(text: Words, words_each: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-grams of every text."""
    at, grams = text.windows(words_each)
    bounds = np.searchsorted(at, text.first)
    short = SpanHasher(text.hashes)(text.first[:-1], text.first[1:])
    for i, count in enumerate(np.diff(text.first)):
        if count >= words_each:
            yield np.unique(grams[bounds[i] : bounds[i + 1]])
        else:
            yield short[i : i + 1] if count else short[:0]


def _digest(members: np.ndarray) -> int:
    """One 64-bit value for a whole set."""
    return int(mix(mix(members).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(members))).view("i8")[0])


def _share(size: float, percent: int) -> float:
    """Part of the hash range from which n-grams of a set of this size are drawn.

    It falls with size, and exceeds the share that similar sets may differ in.
    """
    return min(1.0, 1.4 * (1 - percent / 100) + 1 / size**0.5)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view("i8"))


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([a for a, _ in links], pa.int64()), pa.array([b for _, b in links], pa.int64())], names=["a", "b"]
    )


def _joined(
    ids: list[int], sets: list[np.ndarray], percent: int, groups: list[int] | None = None, asks: list[int] | None = None
) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a block, at most one for each two groups.

    ``groups`` tells which sets are connected already.  With ``asks``, only sets
    marked by it are searched, and only among the others, which come first.
    """
    tree, links = PrefixTree(percent), []
    groups = groups or list(range(len(ids)))
    group = {g: g for g in groups}

    def root(i: int) -> int:
        g = groups[i]
        while group[g] != g:
            group[g] = group[group[g]]
            g = group[g]
        return g

    for i, members in enumerate(sets):
        if asks is None or asks[i]:
            for other in tree.similar(members, lambda j: root(j) == root(i)):
                links.append((ids[i], ids[other]))
                group[root(i)] = root(other)
        if asks is None or not asks[i]:
            tree.add(members, i)
    return links


def _members(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(b, dtype="<u8") for b in column.to_pylist()]


def _rarest_grams(sets: DataFrame, percent: int) -> DataFrame:
    """``gram, doc``: of each set the rarest n-grams, one of which any similar set must share."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = _members(batch.column(1))
            sizes = np.array([len(m) for m in members])
            row = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            columns = [batch.column(0).take(row), pa.array(sizes).take(row), _long(np.concatenate(members))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc", "size", "gram"])

    grams = sets.select("doc", "members").mapInArrow(spread, "doc long, size long, gram long")
    shared = grams.join(grams.groupBy("gram").agg(F.count("*").alias("uses")).where("uses > 1"), "gram")
    own = Window.partitionBy("doc")
    # Places count from the rarest n-gram; those that no other set has come first.
    place = F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("uses", "gram"))
    needed = F.ceil(F.col("size") * F.lit(percent) / F.lit(100))
    return shared.withColumn("place", place).where(F.col("place") <= F.col("size") - needed + 1).select("gram", "doc")


def _blocks_to_compare(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """``family, block, component, asks, doc``: sets in blocks, and those that must be compared with a block.

    Sets that share a rare n-gram with each other, directly or through others,
    are a family, cut into blocks.  A set is sent to a block only if it shares a
    rare n-gram with another group there.  Of two groups that share one, only
    the sets outside the n-gram's largest group are sent.
    """
    rare = stored(_rarest_grams(sets, percent), "rare-grams")
    first = rare.groupBy("gram").agg(F.min("doc").alias("b"))
    family = connected_components(rare.join(first, "gram").select(F.col("doc").alias("a"), "b"))
    sizes = family.groupBy("component").agg(F.ceil(F.count("*") / F.lit(BLOCK_CLASSES)).cast("int").alias("blocks"))
    placed = (
        family.join(sizes, "component")
        .select(
            F.col("node").alias("doc"), F.col("component").alias("family"), F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block")
        )
        .join(groups.withColumnRenamed("node", "doc"), "doc", "left")
        .withColumn("component", F.coalesce("component", "doc"))
    )
    placed = stored(placed, "placed")
    rare = rare.join(placed, "doc")
    there = rare.groupBy("gram", "family", "block", "component").agg(F.count("*").alias("n"))
    main = there.groupBy("gram", "component").agg(F.sum("n").alias("n")).groupBy("gram")
    main = main.agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("groups")).where("groups > 1")
    blocks = there.groupBy("gram", "family", "block").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    outside = rare.join(main, "gram").where("component <> main").select("gram", "doc", "component")
    sent = outside.join(blocks, "gram").where("component <> low OR component <> high")
    sent = stored(sent.select("family", "block", "component", F.lit(1).alias("asks"), "doc").distinct(), "sent")
    asked = placed.join(sent.select("family", "block").distinct(), ["family", "block"], "left_semi")
    return asked.select("family", "block", "component", F.lit(0).alias("asks"), "doc").unionByName(sent)


def similar_documents(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """Link ``docs (doc_id, text, ...)`` whose sets share ``percent`` of their union.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set)
    and ``component_id`` (smallest id reachable by links, itself included).
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in words(batch.column(1), fold_case=True):
                sets = list(_sets(text, words_each))
                ids = batch.column(0).slice(text.row, len(text))
                columns = [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array([_digest(s) for s in sets], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "class"])

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in words(batch.column(1), fold_case=True):
                grams, classes, tested = [np.empty(0, dtype=np.uint64)], [], []
                for members in _sets(text, words_each):
                    if len(members):
                        drawn = members[: np.searchsorted(members, np.uint64(_share(len(members), percent) * (2**64 - 2**12)), "right")]
                        # Similar sets may be larger and draw less; only what they draw too can tell.
                        limit = np.uint64(_share(len(members) * 100 / percent, percent) * (2**64 - 2**12))
                        grams.append(drawn)
                        classes.append(np.full(len(drawn), _digest(members)))
                        tested.append(drawn <= limit)
                if classes:
                    columns = [_long(np.concatenate(grams)), pa.array(np.concatenate(classes)), pa.array(np.concatenate(tested))]
                    yield pa.RecordBatch.from_arrays(columns, names=["gram", "class", "tested"])

    texts = _texts(docs)
    measured = stored(texts.mapInArrow(measure, "doc_id long, n_shingles long, class long"), "set-sizes")
    classes = measured.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("class").agg(
        F.min("doc_id").alias("doc"), F.max("n_shingles").alias("size")
    )
    own = (
        texts.mapInArrow(draw, "gram long, class long, tested boolean")
        .groupBy("gram")
        .agg(F.min("class").alias("class"), F.max("class").alias("last"), F.max("tested").alias("tested"))
        .where("class = last AND tested")
        .groupBy("class")
        .agg(F.count("*").alias("own"))
    )
    may_link = classes.join(own, "class", "left").where(F.coalesce("own", F.lit(0)) * 100 <= F.col("size") * (100 - percent))
    may_link = stored(may_link.select(F.col("doc").alias("doc_id")), "may-link")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in words(batch.column(1), fold_case=True):
                sets = [s.tobytes() for s in _sets(text, words_each)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(text.row, len(text)), pa.array(sets, pa.binary())], names=["doc", "members"]
                )

    sets = stored(
        texts.join(may_link, "doc_id").mapInArrow(collect, "doc long, members binary").dropDuplicates(["doc"]), "sets"
    )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mix(np.arange(1, MEETINGS + 1, dtype=np.uint64))
        for batch in batches:
            least = [[mix(m ^ seed).min() for seed in seeds] for m in _members(batch.column(1))]
            keys = np.array(least, dtype=np.uint64).reshape(-1, MEETINGS)
            for meeting in range(MEETINGS):
                columns = [pa.array(np.full(len(keys), meeting)), _long(keys[:, meeting].copy()), *batch.columns]
                yield pa.RecordBatch.from_arrays(columns, names=["meeting", "least", "doc", "members"])

    def join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, 2, BLOCK_CLASSES):
            if block.num_rows > 1:
                yield _link_batch(_joined(block.column(2).to_pylist(), _members(block.column(3)), percent))

    # Ranges, not hashes: a least hash that very many classes share is spread over several tasks.
    order = ("meeting", "least", F.xxhash64("meeting", "doc"))
    links = stored(
        sets.mapInArrow(meet, "meeting long, least long, doc long, members binary")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(join_blocks, _LINKS),
        "links",
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, 2):
            groups, asks, ids = (block.column(i).to_pylist() for i in (2, 3, 4))
            yield _link_batch(_joined(ids, _members(block.column(5)), percent, groups, asks))

    to_compare = _blocks_to_compare(sets, connected_components(links), percent)
    completed = (
        to_compare.join(sets, "doc")
        .select("family", "block", "component", "asks", "doc", "members")
        .repartition("family", "block")
        .sortWithinPartitions("family", "block", "asks")
        .mapInArrow(compare, _LINKS)
    )
    groups = connected_components(links.unionByName(completed))
    placed = classes.join(groups.withColumnRenamed("node", "doc"), "doc", "left").select(
        "class", F.coalesce("component", "doc").alias("component_id")
    )
    return measured.join(placed, "class", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
