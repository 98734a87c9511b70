"""Helpers for tables of embeddings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id, vector`` of rows whose vector has a direction.

    Null vectors, zero vectors, vectors with null or non-finite components, and
    vectors of another length than most are left out.
    """
    vectors = table.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")
    ).where(
        F.col("vec_id").isNotNull()
        & F.col("vector").isNotNull()
        & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    )
    length = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return vectors.where(F.size("vector") == (length["n"] if length else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long vectors as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 0))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, to bound what a task holds besides them."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def runs(batches: Iterator[pa.RecordBatch], keys: int, most: int | None = None) -> Iterator[pa.RecordBatch]:
    """Cut batches sorted by their first ``keys`` columns into one batch per key.

    With ``most``, a longer run comes in several batches of at most that many rows.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)]
        changes = np.zeros(batch.num_rows - 1, dtype=bool)
        for c in columns:
            changes |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
        if held and any(held[-1].column(i)[-1] != batch.column(i)[0] for i in range(keys)):
            yield from _cut(held, most)
            held = []
        for a, b in zip(cuts, cuts[1:]):
            held.append(batch.slice(a, b - a))
            if b < batch.num_rows:
                yield from _cut(held, most)
                held = []
        if most and sum(h.num_rows for h in held) >= most:
            yield from _cut(held, most)
            held = []
    if held:
        yield from _cut(held, most)


def _cut(held: list[pa.RecordBatch], most: int | None) -> Iterator[pa.RecordBatch]:
    run = held[0] if len(held) == 1 else pa.concat_batches(held)
    for a in range(0, run.num_rows, most or run.num_rows):
        yield run.slice(a, most or run.num_rows)
