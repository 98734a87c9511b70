"""Pack tokenised documents into training sequences of fixed capacity.

Documents are placed by best-fit decreasing: longest first, each into the open
sequence with the least room that still holds it.  Pieces of one length are
interchangeable, so the packing is decided on the number of pieces per length,
which is a table of at most ``capacity`` rows whatever the corpus holds, and is
then dealt out to the pieces by their rank within their length.  The result is
the best-fit packing of the whole corpus, not of one partition at a time.

Defined cases: a null or empty text is packed as its end id alone; repeated
rows are packed once each; other columns are ignored; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.llm.encoding import text_encoder
from creditflow.llm.scratch import stored


class RoomTree:
    """Segment tree over remaining capacities, finding the tightest that fits.

    Leaf ``r`` tells whether any open sequence has room for exactly ``r`` more
    tokens; ``tightest`` descends once, so it takes logarithmic time.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._any = [False] * (2 * self._leaves)

    def set(self, room: int, is_open: bool) -> None:
        node = room + self._leaves
        self._any[node] = is_open
        while node > 1:
            node //= 2
            self._any[node] = self._any[2 * node] or self._any[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The least open room of at least ``length``."""
        node = length + self._leaves
        if self._any[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self._any[node + 1]:
                node += 1
                while node < self._leaves:
                    node = 2 * node if self._any[2 * node] else 2 * node + 1
                return node - self._leaves
            node //= 2
        return None


def best_fit_decreasing(pieces_by_length: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place all pieces; return runs (length, first rank, pieces, first sequence, offset).

    Piece ``first rank + i`` of that length goes to sequence
    ``first sequence + i``.  Sequences in the same state are handled as one
    run, so the work and the result depend on the number of lengths, not on
    the number of pieces.
    """
    tree, open_runs, runs, sequences = RoomTree(capacity), {}, [], 0

    def keep_open(room: int, first: int, count: int) -> None:
        if room and count:
            open_runs.setdefault(room, []).append((first, count))
            tree.set(room, True)

    for length in sorted(pieces_by_length, reverse=True):
        rank, left = 0, pieces_by_length[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first = capacity, sequences
                count = -(-left // (capacity // length))
                sequences += count
            else:
                first, count = open_runs[room].pop()
                if not open_runs[room]:
                    tree.set(room, False)
            each = room // length
            full = min(count, left // each)
            rest = min(left - full * each, each) if full < count else 0
            for layer in range(each if full else 0):
                runs.append((length, rank, full, first, capacity - room + layer * length))
                rank += full
            keep_open(room - each * length, first, full)
            for layer in range(rest):
                runs.append((length, rank, 1, first + full, capacity - room + layer * length))
                rank += 1
            if full < count:
                keep_open(room - rest * length, first + full, 1 if rest else 0)
                used = full + bool(rest)
                keep_open(room, first + used, count - used)
            left -= full * each + rest
    return runs


def _pieces(tokenizer_file: str, end_id: int, capacity: int, special_as_text: bool):
    """Batches of (doc_id, text) to batches of pieces with their token ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file, special_as_text)
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for row, ids, offsets in encoder.encode(batch.column(1)):
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                sizes = np.diff(offsets) + 1
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = (sizes - (pieces - 1) * capacity)[doc]
                start = np.where(nth == 0, 0, first + (nth - 1) * capacity)
                length = np.where(nth == 0, first, capacity)
                order = np.argsort(length, kind="stable")
                ordered = length[order]
                rank = np.empty(len(doc), dtype=np.int64)
                rank[order] = np.arange(len(doc)) - np.searchsorted(ordered, ordered)
                rank += seen[length]
                seen += np.bincount(length, minlength=capacity + 1)
                ends = np.zeros(len(doc) + 1, dtype=np.int32)
                np.cumsum(length * 4, out=ends[1:])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row + doc)),
                        pa.array(nth.astype(np.int32)),
                        pa.array(start),
                        pa.array(length),
                        pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(ids)]),
                        pa.array(np.full(len(doc), part, dtype=np.int32)),
                        pa.array(rank),
                    ],
                    names=["doc_id", "piece", "start", "length", "token_ids", "part", "rank"],
                )

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = 2048, special_as_text: bool = False) -> DataFrame:
    """Pack ``docs (doc_id, text, ...)`` into sequences of at most ``capacity`` tokens.

    Each document is its token ids followed by ``end_id``.  Only a document
    longer than ``capacity`` is cut: into full pieces behind a first piece that
    holds the remainder.  Returns one row per piece: ``doc_id``, ``piece``,
    ``start`` (its document's ids before it), ``length``, ``token_ids``
    (little-endian unsigned 32-bit), ``sequence_id`` and ``offset`` there.
    """
    spark = docs.sparkSession
    pieces = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
            _pieces(tokenizer_file, end_id, capacity, special_as_text),
            "doc_id long, piece int, start long, length long, token_ids binary, part int, rank long",
        ),
        "pieces",
    )
    counts = stored(pieces.groupBy("part", "length").agg(F.count("*").alias("pieces")), "piece-counts")
    by_length = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    runs = spark.createDataFrame(
        best_fit_decreasing(by_length, capacity),
        "length long, run_from long, run_pieces long, run_sequence long, offset long",
    )
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shares = counts.withColumn("share_from", F.coalesce(F.sum("pieces").over(before), F.lit(0)))
    overlap = (F.col("run_from") < F.col("share_from") + F.col("pieces")) & (
        F.col("share_from") < F.col("run_from") + F.col("run_pieces")
    )
    slots = (
        shares.join(runs, "length")
        .where(overlap)
        .select(
            "part",
            "length",
            "offset",
            (F.col("run_from") - F.col("share_from")).alias("slot_from"),
            (F.col("run_from") + F.col("run_pieces") - F.col("share_from")).alias("slot_to"),
            "run_sequence",
        )
    )
    return (
        pieces.join(slots, ["part", "length"])
        .where((F.col("rank") >= F.col("slot_from")) & (F.col("rank") < F.col("slot_to")))
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "token_ids",
            (F.col("run_sequence") + F.col("rank") - F.col("slot_from")).alias("sequence_id"),
            "offset",
        )
    )
