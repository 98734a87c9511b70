"""Incremental feed ingest with Structured Streaming.

New drop files in a landing folder are cleaned exactly once into a Parquet
work folder partitioned by ``run_date``:

* the file source remembers processed paths in the checkpoint, so a restart
  resumes where it stopped and the Parquet sink's commit log keeps each batch
  exactly once;
* processed files are moved to an archive folder (``cleanSource=archive``);
* a landing file that was written anew after a file of its path was taken is
  *reused*, whether or not the first one is archived yet: the file source would
  skip it silently, so the job refuses to start instead.

Drops carry their day in a ``load_date=YYYY-MM-DD`` folder, which becomes the
rows' ``run_date``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from creditflow.feeds import FeedSpec
from creditflow.operators.cleaning import clean_feed
from creditflow.sources.feeds import CSV_DIALECT, conform, text_schema, text_values


class ReusedPathError(RuntimeError):
    """A landing file has the path of a file that was already ingested."""


def _plain_path(c: str | Column) -> Column:
    """A path without its scheme and with single leading slash, comparable between listings."""
    return F.regexp_replace(c, r"^([A-Za-z][A-Za-z0-9+.-]*:)?/+", "/")


def ingested_files(spark: SparkSession, checkpoint: str) -> DataFrame | None:
    """Path and modification time of every file that the stream's checkpoint records as taken."""
    try:
        log = spark.read.text(f"{checkpoint}/sources/0")
    except AnalysisException:
        return None
    entry = F.from_json("value", "path string, timestamp bigint")
    return (
        log.where(F.col("value").startswith("{"))
        .select(entry.alias("entry"))
        .select(_plain_path(F.url_decode("entry.path")).alias("path"), F.col("entry.timestamp").alias("taken_at"))
        .distinct()
    )


def reused_paths(spark: SparkSession, landing: str, checkpoint: str) -> DataFrame | None:
    """Landing files that were written anew after a file of the same path was taken."""
    taken = ingested_files(spark, checkpoint)
    if taken is None:
        return None
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    try:
        here = files.load(landing).select(
            _plain_path("path").alias("path"), F.unix_millis("modificationTime").alias("modified_at")
        )
    except AnalysisException:
        return None
    return here.join(taken, "path", "inner").where("modified_at <> taken_at").select("path")


def refuse_reused_paths(spark: SparkSession, landing: str, checkpoint: str) -> None:
    """Raise :class:`ReusedPathError` if a landing file replaces one that was ingested before."""
    reused = reused_paths(spark, landing, checkpoint)
    if reused is None:
        return
    sample = [r["path"] for r in reused.limit(5).collect()]
    if sample:
        raise ReusedPathError(f"landing files reuse ingested paths: {sample}")


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming ingest reads, writes, archives and checkpoints."""

    landing: str
    sink: str
    checkpoint: str
    archive: str


def feed_stream(
    spark: SparkSession,
    spec: FeedSpec,
    landing: str,
    fmt: str = "parquet",
    max_files_per_trigger: int = 1,
    archive: str | None = None,
    options: dict | None = None,
) -> DataFrame:
    """A cleaned stream of a feed's drops, ``run_date`` from the drop's folder."""
    columns = text_schema(spec) if fmt == "csv" else spec.raw_schema
    schema = T.StructType(columns.fields + [T.StructField("load_date", T.DateType())])
    reader = spark.readStream.format(fmt).schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.options(**CSV_DIALECT)
    if archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    raw = reader.options(**(options or {})).load(landing)
    if fmt == "csv":
        raw = text_values(raw, spec, F.col("load_date"))
    return clean_feed(conform(raw, spec, keep=("load_date",)), spec, F.col("load_date"))


def start_feed_ingest(
    spark: SparkSession,
    spec: FeedSpec,
    paths: StreamPaths,
    fmt: str = "parquet",
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume) the ingest of ``spec``'s drops into ``paths.sink``.

    With ``available_now`` the query processes every landed file and stops;
    otherwise it keeps polling the landing folder.
    """
    refuse_reused_paths(spark, paths.landing, paths.checkpoint)
    cleaned = feed_stream(spark, spec, paths.landing, fmt, max_files_per_trigger, paths.archive)
    writer = (
        cleaned.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("run_date")
        .option("checkpointLocation", paths.checkpoint)
        .queryName(f"ingest_{spec.name}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(paths.sink)


def run_feed_ingest(
    spark: SparkSession, spec: FeedSpec, paths: StreamPaths, fmt: str = "parquet", max_files_per_trigger: int = 1
) -> DataFrame:
    """Ingest every landed drop, wait for it, and return the sink's rows."""
    q = start_feed_ingest(spark, spec, paths, fmt, max_files_per_trigger, available_now=True)
    q.awaitTermination()
    return spark.read.parquet(paths.sink).select(*spec.clean_columns)
