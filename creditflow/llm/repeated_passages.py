"""Remove passages that already occur in an earlier document.

A passage repeats where a window of ``window`` consecutive words also starts in
a document with a smaller id.  Windows are cut into stretches that share their
anchor, the least hash among the short word groups inside the window: equal
windows have equal anchors wherever they lie, so an anchor and all that is
needed to compare its stretches can be dealt to one shard.  Each shard builds a
compressed full-text index of its distinct stretches and streams them through
it.  Shards are bounded: the stretches of a very frequent anchor fill several,
and what each leaves open is settled by the hash of the window.

Defined cases: a null or empty text has no words; words of fewer than
``window`` in a text are all kept; a passage repeated within one document only
is kept; of documents that are equal the one with the smallest id stays whole;
rows that repeat an id are one document and should agree in their text; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditflow.llm.fm_index import WordIndex
from creditflow.llm.hashing import SpanHasher, Words, words
from creditflow.llm.scratch import stored
from creditflow.llm.vectors import runs

#: Words of the groups that anchors are chosen from.
ANCHOR_WORDS = 8
#: Distinct stretches of one anchor that share a shard, and words that share an index.
SHARD_STRETCHES = 1500
INDEX_WORDS = 120_000


def _least_over(values: np.ndarray, width: int) -> np.ndarray:
    """Least of ``width`` consecutive values from each place that has them."""
    least, reach = values, 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def _stretches(text: Words, window: int) -> tuple[np.ndarray, ...]:
    """(text, first word there, windows, anchor, content) of every run of windows with one anchor."""
    at, groups = text.windows(min(ANCHOR_WORDS, window))
    last = np.repeat(text.first[1:], np.diff(text.first))
    starts = np.flatnonzero(np.arange(len(last)) + window <= last)
    if not len(starts):
        return tuple(np.empty(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashes = np.full(len(last), np.iinfo(np.uint64).max, dtype=np.uint64)
    hashes[at] = groups
    anchors = _least_over(hashes, window - min(ANCHOR_WORDS, window) + 1)[starts]
    document = np.searchsorted(text.first, starts, side="right") - 1
    new = np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (document[1:] != document[:-1])])
    begin = np.flatnonzero(new)
    count = np.diff(np.append(begin, len(starts)))
    first = starts[begin]
    content = SpanHasher(text.hashes)(first, first + count + window - 1)
    return document[begin], first - text.first[document[begin]], count, anchors[begin], content


def _batch(columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) if not isinstance(c, pa.Array) else c for c in columns.values()], names=list(columns))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def repeated_windows(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id, start, windows``: runs of windows that an earlier document has too."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in words(batch.column(1)):
                document, start, count, anchor, content = _stretches(text, window)
                ids = batch.column(0).take(pa.array(text.row + document))
                yield _batch({"doc_id": ids, "start": start, "windows": count, "anchor": anchor.view("i8"), "content": content.view("i8")})

    found = _texts(docs).mapInArrow(cut, "doc_id long, start long, windows long, anchor long, content long")
    stretches = stored(found.where("doc_id IS NOT NULL"), "stretches")
    contents = stretches.groupBy("anchor", "content").agg(
        F.min("doc_id").alias("owner"), F.min(F.struct("doc_id", "start", "windows")).alias("sample"), F.count("*").alias("uses")
    )
    contents = stored(contents, "contents")
    variants = contents.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")
    shards = F.ceil(F.col("variants") / F.lit(SHARD_STRETCHES)).cast("int")
    to_index = (
        contents.join(variants, "anchor")
        .select("sample.*", "anchor", "content", F.pmod("content", shards).cast("int").alias("shard"), (shards > 1).alias("shared"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "windows", "anchor", "shard", "shared", "content")).alias("stretches"))
    )

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in words(batch.column(1)):
                lists = batch.column(2).slice(text.row, len(text))
                rows = lists.flatten()
                start, windows = rows.field("start").to_numpy(), rows.field("windows").to_numpy()
                document = np.repeat(np.arange(len(text)), lists.value_lengths().to_numpy())
                sizes = windows + window - 1
                ends = np.cumsum(sizes)
                take = np.repeat(text.first[document] + start - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
                codes = (text.hashes[take] >> np.uint64(32)).astype("<u4")
                offsets = pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32))
                yield _batch(
                    {
                        "anchor": rows.field("anchor"),
                        "shard": rows.field("shard"),
                        "shared": rows.field("shared"),
                        "content": rows.field("content"),
                        "doc_id": batch.column(0).take(pa.array(text.row + document)),
                        "words": pa.Array.from_buffers(pa.binary(), len(rows), [None, offsets, pa.py_buffer(codes)]),
                    }
                )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for run in runs(batches, 2):
            held.append(run)
            size += run.column(5).nbytes // 4
            if size >= INDEX_WORDS:
                yield from searched(held)
                held, size = [], 0
        if held:
            yield from searched(held)

    def searched(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.concat_batches(held)
        texts = [np.frombuffer(t, dtype="<u4") for t in shard.column(5).to_pylist()]
        sizes = np.array([len(t) for t in texts])
        codes, first = np.concatenate(texts), np.concatenate([[0], np.cumsum(sizes)])
        anchors, owners, content = (shard.column(i).to_numpy() for i in (0, 4, 3))
        row, place = WordIndex(codes, first, owners).repeated(window)
        order = np.lexsort((place, row))
        row, place = row[order], place[order]
        new = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(place) != 1)])[: len(row)])
        yield _batch(
            {
                "anchor": anchors[row[new]],
                "content": content[row[new]],
                "owner": owners[row[new]],
                "place": place[new],
                "windows": np.diff(np.append(new, len(row))),
                "open": pa.nulls(len(new), pa.int64()),
            }
        )
        shared = np.flatnonzero(shard.column(2).to_numpy(zero_copy_only=False))
        if len(shared):
            covered = np.zeros(len(codes) + 1, dtype=bool)
            covered[first[row] + place] = True
            counts = sizes[shared] - window + 1
            ends = np.cumsum(counts)
            at = np.repeat(first[shared] - ends + counts, counts) + np.arange(ends[-1])
            owner = np.repeat(shared, counts)
            at, owner = at[~covered[at]], owner[~covered[at]]
            hashes = SpanHasher(codes.astype(np.uint64))(at, at + window).view("i8")
            ones = np.ones(len(at), dtype=np.int64)
            yield _batch({"anchor": anchors[owner], "content": content[owner], "owner": owners[owner], "place": at - first[owner], "windows": ones, "open": hashes})

    searched_shards = stored(
        _texts(docs)
        .join(to_index, "doc_id")
        .mapInArrow(send, "anchor long, shard int, shared boolean, content long, doc_id long, words binary")
        .repartition("anchor", "shard")
        .sortWithinPartitions("anchor", "shard")
        .mapInArrow(search, "anchor long, content long, owner long, place long, windows long, open long"),
        "repeats",
    )
    # Windows that are new to their shard but not to another shard of the same anchor.
    left_open = searched_shards.where("open IS NOT NULL")
    earliest = left_open.groupBy("anchor", "open").agg(F.min("owner").alias("earliest"), F.max("owner").alias("latest")).where("earliest < latest")
    settled = left_open.join(earliest, ["anchor", "open"]).where("owner > earliest").select("anchor", "content", "place", "windows")
    partly = searched_shards.where("open IS NULL").select("anchor", "content", "place", "windows").unionByName(settled)
    ranges = partly.groupBy("anchor", "content").agg(F.collect_list(F.struct("place", "windows")).alias("ranges"))
    # A later copy of a whole stretch repeats all of it; its owner repeats what the search found.
    whole = F.array(F.struct(F.lit(0).cast("long").alias("place"), F.col("windows").alias("windows")))
    known = contents.select("anchor", "content", "owner", "uses").join(ranges, ["anchor", "content"], "left").where("uses > 1 OR ranges IS NOT NULL")
    return (
        stretches.join(known, ["anchor", "content"])
        .select("doc_id", "start", F.explode(F.when(F.col("doc_id") > F.col("owner"), whole).otherwise(F.col("ranges"))).alias("range"))
        .select("doc_id", (F.col("start") + F.col("range.place")).alias("start"), F.col("range.windows").alias("windows"))
    )


def remove_repeated_passages(docs: DataFrame, window: int = 50, carry: bool = False) -> DataFrame:
    """Cut repeated passages out of ``docs (doc_id, text, ...)``.

    Returns one row per document: ``doc_id, n_words, n_removed`` and
    ``kept_text``, the remaining words joined by single spaces.  With ``carry``
    the struct ``document`` holds the columns that the row came with.
    """
    rows = _texts(docs)
    if carry:
        document = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document")
        rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), document)
    repeats = repeated_windows(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("repeats"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            for text, repeats in zip(batch.column(1), batch.column(2)):
                found = text.as_buffer().to_pybytes().split() if text.is_valid else []
                total.append(len(found))
                if repeats.is_valid:
                    ranges = repeats.values
                    start = np.minimum(ranges.field("start").to_numpy(), len(found))
                    end = np.minimum(start + ranges.field("windows").to_numpy() + window - 1, len(found))
                    depth = np.bincount(start, minlength=len(found) + 1) - np.bincount(end, minlength=len(found) + 1)
                    found = [found[i] for i in np.flatnonzero(np.cumsum(depth)[:-1] == 0)]
                removed.append(total[-1] - len(found))
                kept.append(b" ".join(found).decode())
            columns = {
                "doc_id": batch.column(0),
                "n_words": pa.array(total, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "kept_text": pa.array(kept, pa.string()),
            }
            yield _batch(columns | ({"document": batch.column(3)} if carry else {}))

    found = rows.join(repeats, "doc_id", "left").select("doc_id", "text", "repeats", *(["document"] if carry else []))
    schema = T.StructType.fromDDL("doc_id long, n_words long, n_removed long, kept_text string")
    return found.mapInArrow(cut, schema.add(found.schema["document"]) if carry else schema)
