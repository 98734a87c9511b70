"""Write documents as token ids in sorted binary shards, and read them by key.

A store is a folder with two tables.  ``shards`` has one row per shard: the
token ids of consecutive documents as one binary payload, the documents' keys
and positions, and a minimal perfect hash from key to document with a stored
fingerprint per key.  ``manifest`` has each shard's key range and the number of
token ids before it.  Both are written by Spark's committed writer, so a lost
or repeated task leaves no partial shard.

Defined cases: a null or empty text is stored as its end id alone; rows that
share a key are stored side by side and found together; rows without a key come
first and are found by scans only; other columns are ignored; an empty table
gives an empty store.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditflow.llm.encoding import text_encoder
from creditflow.llm.hashing import mix

#: A shard is closed when it holds this many token ids.
SHARD_IDS = 4_000_000

_LEVEL_SEED = 0xA24BAED4963EE407
_FINGERPRINT_SEED = np.uint64(0x9FB21C651E98DF25)


@dataclass
class PerfectHash:
    """Minimal perfect hash of 64-bit keys: level after level of bit sets.

    A key belongs to the first level where its bit is its own; its number is
    the count of set bits before that bit.  A key that was never stored gets
    some number or none, which the fingerprints tell apart.
    """

    level_bits: np.ndarray
    words: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """``keys`` must be distinct."""
        sizes, levels, left = [], [], keys.astype(np.int64).view(np.uint64)
        while len(left):
            bits = -(-len(left) * 3 // 2 // 64) * 64 or 64
            at = cls._bit(left, len(sizes), bits)
            alone = np.bincount(at, minlength=bits) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(bits)
            left = left[~alone[at]]
        return cls(np.array(sizes, dtype=np.int64), np.concatenate(levels) if levels else np.empty(0, dtype="<u8"))

    @staticmethod
    def _bit(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
        return (mix(keys + np.uint64(_LEVEL_SEED * (level + 1) % (1 << 64))) % np.uint64(bits)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 where no level has it."""
        keys = keys.astype(np.int64).view(np.uint64)
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        out, base = np.full(len(keys), -1, dtype=np.int64), 0
        for level, bits in enumerate(self.level_bits):
            todo = np.flatnonzero(out < 0)
            if not len(todo):
                break
            at = base + self._bit(keys[todo], level, int(bits))
            word, shift = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> shift) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << shift) - np.uint64(1)))
            out[todo[hit]] = (before[at >> 6] + below)[hit]
            base += int(bits)
        return out


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.int64).view(np.uint64) ^ _FINGERPRINT_SEED) >> np.uint64(32)).astype("<u4")


SHARD_SCHEMA = (
    "part int, shard int, keyless int, doc_ids binary, ends binary, token_bytes int, token_ids binary, "
    "level_bits array<long>, level_words binary, fingerprints binary, key_rows binary, "
    "first_id long, last_id long, n_docs long, n_ids long"
)


def _shard(part: int, shard: int, keys: list, sizes: np.ndarray, ids: np.ndarray, dtype: str) -> pa.RecordBatch:
    keyless = sum(k is None for k in keys)
    doc_ids = np.array([k or 0 for k in keys[:keyless]] + keys[keyless:], dtype="<i8")
    distinct, rows = np.unique(doc_ids[keyless:], return_index=True)
    index = PerfectHash.build(distinct)
    numbers = index.numbers(distinct)
    fingerprints, key_rows = np.empty(len(distinct), dtype="<u4"), np.empty(len(distinct), dtype="<i4")
    fingerprints[numbers], key_rows[numbers] = _fingerprints(distinct), rows + keyless
    values = {
        "part": part, "shard": shard, "keyless": keyless, "doc_ids": doc_ids.tobytes(),
        "ends": np.cumsum(sizes).astype("<i8").tobytes(), "token_bytes": np.dtype(dtype).itemsize,
        "token_ids": ids.astype(dtype).tobytes(), "level_bits": index.level_bits.tolist(),
        "level_words": index.words.tobytes(), "fingerprints": fingerprints.tobytes(), "key_rows": key_rows.tobytes(),
        "first_id": int(distinct[0]) if len(distinct) else None, "last_id": int(distinct[-1]) if len(distinct) else None,
        "n_docs": len(keys), "n_ids": len(ids),
    }
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    fields = [f.split() for f in SHARD_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([values[n]], types[t]) for n, t in fields], names=[n for n, _ in fields])


def _shards(tokenizer_file: str, end_id: int, shard_ids: int, special_as_text: bool):
    """Batches of (doc_id, text), in key order, to one-row batches of shards."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file, special_as_text)
        dtype = "<u2" if max(encoder.vocabulary_size, end_id + 1) <= 1 << 16 else "<u4"
        part, shard = TaskContext.get().partitionId(), 0
        keys, sizes, ids, held = [], [], [], 0
        for batch in batches:
            for row, found, offsets in encoder.encode(batch.column(1)):
                keys += batch.column(0).slice(row, len(offsets) - 1).to_pylist()
                sizes.append(np.diff(offsets) + 1)
                ids.append(np.insert(found, offsets[1:], end_id).astype(dtype))
                held += len(ids[-1])
                if held >= shard_ids:
                    yield _shard(part, shard, keys, np.concatenate(sizes), np.concatenate(ids), dtype)
                    shard, keys, sizes, ids, held = shard + 1, [], [], [], 0
        if keys:
            yield _shard(part, shard, keys, np.concatenate(sizes), np.concatenate(ids), dtype)

    return run


def write_token_store(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, shard_ids: int = SHARD_IDS, special_as_text: bool = False
) -> None:
    """Encode ``docs (doc_id, text, ...)`` and store them at the new folder ``path``.

    Every text is followed by ``end_id``; documents lie in ascending key order.
    """
    spark = docs.sparkSession
    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(_shards(tokenizer_file, end_id, shard_ids, special_as_text), SHARD_SCHEMA)
        .write.option("compression", "zstd")
        .parquet(f"{path}/shards")
    )
    shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards").select("part", "shard", "first_id", "last_id", "n_docs", "n_ids")
    # Only the totals of the parts, one row each, are summed up in a single task.
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_ids").over(earlier(Window.orderBy("part"))), F.lit(0)).alias("part_start"))
    within = F.coalesce(F.sum("n_ids").over(earlier(Window.partitionBy("part").orderBy("shard"))), F.lit(0))
    (
        shards.withColumn("start", within)
        .join(parts, "part")
        .withColumn("start", F.col("start") + F.col("part_start"))
        .drop("part_start")
        .write.parquet(f"{path}/manifest")
    )


def _documents(keys: list[int] | None):
    """Shard rows to their documents: all of them, or those with the given keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in batch.to_pylist():
                doc_ids, ends = np.frombuffer(s["doc_ids"], "<i8"), np.frombuffer(s["ends"], "<i8")
                stored = doc_ids[s["keyless"] :]
                wanted = np.unique(stored) if keys is None else np.array(keys, dtype=np.int64)
                index = PerfectHash(np.array(s["level_bits"], dtype=np.int64), np.frombuffer(s["level_words"], "<u8"))
                numbers = index.numbers(wanted)
                found = numbers >= 0
                found[found] = np.frombuffer(s["fingerprints"], "<u4")[numbers[found]] == _fingerprints(wanted[found])
                first = np.frombuffer(s["key_rows"], "<i4")[numbers[found]].astype(np.int64)
                repeats = np.searchsorted(stored, doc_ids[first], "right") + s["keyless"] - first
                rows = np.repeat(first - np.cumsum(repeats) + repeats, repeats) + np.arange(repeats.sum())
                if keys is None:
                    rows = np.concatenate([np.arange(s["keyless"]), rows])
                tokens = np.frombuffer(s["token_ids"], f"<u{s['token_bytes']}")
                for some in np.array_split(rows, max(1, len(rows) // 2000)):
                    starts = np.where(some > 0, ends[some - 1], 0)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(doc_ids[some], mask=some < s["keyless"]),
                            pa.array(np.full(len(some), s["part"], dtype=np.int32)),
                            pa.array(np.full(len(some), s["shard"], dtype=np.int32)),
                            pa.array(starts),
                            pa.array(ends[some] - starts),
                            pa.array([tokens[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends[some])], pa.binary()),
                        ],
                        names=["doc_id", "part", "shard", "place", "n_tokens", "token_ids"],
                    )

    return run


def read_token_store(spark: SparkSession, path: str, keys: list[int] | None = None) -> DataFrame:
    """Documents of a store: ``doc_id, start, n_tokens, token_ids``.

    With ``keys``, only shards whose key range may hold one are read, and each
    key is found in its shard in constant time.  ``start`` counts the token ids
    of all documents before it; ``token_ids`` are little-endian unsigned 32-bit.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")
    if keys is not None:
        in_range = F.lit(False)
        for key in keys:
            in_range |= (F.col("first_id") <= key) & (F.col("last_id") >= key)
        shards = shards.where(in_range)
    manifest = spark.read.parquet(f"{path}/manifest").select("part", "shard", F.col("start").alias("shard_start"))
    return (
        shards.mapInArrow(_documents(keys), "doc_id long, part int, shard int, place long, n_tokens long, token_ids binary")
        .join(manifest, ["part", "shard"])
        .select("doc_id", (F.col("shard_start") + F.col("place")).alias("start"), "n_tokens", "token_ids")
    )
