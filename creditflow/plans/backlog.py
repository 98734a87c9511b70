"""Loading a landing folder that holds many days of CSV drops."""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from creditflow.feeds import FEEDS
from creditflow.operators import ledger as led
from creditflow.operators.cleaning import clean_feed
from creditflow.plans.ingest import LEDGER_SCHEMA, commit_ledger, current_ledger, ensure_work_table, load_cleaned
from creditflow.sources.catalog import Warehouse, checkpoint_table, create_database, create_external_table, replace_partitions
from creditflow.sources.feeds import conform, doubtful, read_text_drops, rescued_fields
from creditflow.sources.landing import list_landing_files

RESCUED_SCHEMA = "feed string, run_date date, column_name string, rescued bigint"

#: Landed files are named ``<day>/<feed>.csv``.
LANDED_FILE = r"/(\d{4}-\d{2}-\d{2})/([^/]+)\.csv$"


@dataclass(frozen=True)
class LandedFile:
    path: str
    day: dt.date
    feed: str


@dataclass
class BacklogResult:
    """One row per landed file, and what went wrong with the files that failed in this run."""

    files: DataFrame
    errors: dict[str, str]


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The (path, run_date, feed) of every CSV file below ``<folder>/<day>/``."""
    return (
        list_landing_files(spark, folder)
        .select(
            "path",
            F.to_date(F.regexp_extract("path", LANDED_FILE, 1).try_cast("date")).alias("run_date"),
            F.regexp_extract("path", LANDED_FILE, 2).alias("feed"),
        )
        .where(F.col("run_date").isNotNull())
    )


def _load_files(spark: SparkSession, wh: Warehouse, feed: str, files: list[LandedFile]) -> None:
    """Archive the files under their run dates, clean them into the work table and keep what doesn't fit there."""
    spec, paths, days = FEEDS[feed], [f.path for f in files], sorted({f.day for f in files})
    day = F.regexp_extract(F.col("_metadata.file_path"), LANDED_FILE, 1).cast("date")
    archive_files(spark, paths, day, f"{wh.root}/archive/{feed}/{uuid.uuid4().hex}")
    seen = Observation()
    doubtful_days = F.collect_set(F.when(doubtful(spec), F.col("run_date")))
    rows = read_text_drops(spark, paths, spec, run_date=day).observe(seen, doubtful_days.alias("doubtful"))
    # Every file holds one day, so neither table needs a shuffle.
    load_cleaned(spark, wh, feed, clean_feed(conform(rows, spec, keep=("run_date",)), spec, F.col("run_date")), days)
    # Most drops are sound; only the others are read again, for the fields that did not fit.
    again = [f.path for f in files if f.day in seen.get["doubtful"]]
    keep_rescued(spark, wh, feed, rescued_fields(read_text_drops(spark, again, spec, run_date=day), spec), days)


def archive_files(spark: SparkSession, paths: list[str], day: Column, archive: str) -> None:
    """Copy files line by line to ``archive``, by run date.

    A file is its lines in the order of ``block`` and ``number``, joined by line feeds.
    """
    lines = spark.read.option("lineSep", "\n").text(paths)
    lines.select(
        day.alias("run_date"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("number"),
        F.col("value").alias("line"),
    ).write.partitionBy("run_date").option("compression", "zstd").parquet(archive)


def rescue_table(wh: Warehouse, feed: str) -> str:
    return wh.work(f"rescued_{feed}")


def keep_rescued(spark: SparkSession, wh: Warehouse, feed: str, rescued: DataFrame, days: list[dt.date]) -> None:
    """Make ``rescued`` the content of ``days`` in the feed's table of rescued fields."""
    name, place = rescue_table(wh, feed), f"rescued_{feed}"
    create_database(spark, wh.work_db, f"{wh.root}/work")
    create_external_table(spark, name, rescued.schema, wh.work_path(place))
    replace_partitions(spark, name, rescued, f"{wh.root}/work/{place}-loads/{uuid.uuid4().hex}", "run_date", days, together=True)


def rescued_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Rescued fields per feed, day and column."""
    counts = None
    for feed in FEEDS:
        name = rescue_table(wh, feed)
        if spark.catalog.tableExists(name.replace("`", "")):
            some = spark.table(name).groupBy(F.lit(feed).alias("feed"), "run_date", "column_name").agg(F.count(F.lit(1)).alias("rescued"))
            counts = some if counts is None else counts.unionByName(some)
    return spark.createDataFrame([], RESCUED_SCHEMA) if counts is None else counts


def _load_feed(spark: SparkSession, wh: Warehouse, feed: str, files: list[LandedFile]) -> dict[dt.date, str | None]:
    """Load a feed's files together; if that fails, day by day.  Returns each day's error, if any."""
    days = sorted({f.day for f in files})
    if feed not in FEEDS:
        return dict.fromkeys(days, "unknown feed")
    try:
        _load_files(spark, wh, feed, files)
        return dict.fromkeys(days)
    except Exception as exc:  # reported per file to the caller
        if len(days) == 1:
            return {days[0]: str(exc)}
    outcomes = {}
    for day in days:
        outcomes |= _load_feed(spark, wh, feed, [f for f in files if f.day == day])
    return outcomes


def load_backlog(spark: SparkSession, folder: str, wh: Warehouse) -> BacklogResult:
    """Load every file below ``folder`` that the warehouse's ledger doesn't hold as completed.

    All pending days of a feed are loaded in one job, the feeds side by side, and
    recorded in the ledger when the feed is done.  A run that was stopped repeats
    only the feeds it was loading, whose days are replaced, never doubled.  Files that
    fail are recorded and the run goes on.  Loaded files are copied to the warehouse's
    archive; the landing folder itself is left as it is.  A day gets a completion marker once all its files are
    completed.
    """
    listed = checkpoint_table(landed_files(spark, folder), f"{wh.root}/listings/{uuid.uuid4().hex}")
    ledger = current_ledger(spark, wh)
    pending = listed.join(led.completed_pairs(ledger), ["run_date", "feed"], "left_anti")
    # One entry per file still to load: names, not data.
    files = [LandedFile(r["path"], r["run_date"], r["feed"]) for r in pending.collect()]
    feeds = sorted({f.feed for f in files})
    errors = {}
    with ThreadPoolExecutor(max_workers=len(FEEDS)) as pool:
        loads = {pool.submit(_load_feed, spark, wh, feed, [f for f in files if f.feed == feed]): feed for feed in feeds}
        for load in as_completed(loads):
            feed, outcomes = loads[load], load.result()
            errors |= {f"{day}/{feed}.csv": error for day, error in outcomes.items() if error}
            rows = [(day, feed, led.FAILED if error else led.COMPLETED) for day, error in outcomes.items()]
            ledger = commit_ledger(spark, wh, led.upsert_ledger(ledger, spark.createDataFrame(rows, LEDGER_SCHEMA)))
    if files:
        mark_complete_days(spark, wh, listed, ledger, sorted({f.day for f in files}))
    return BacklogResult(file_report(spark, wh, listed, ledger), errors)


def mark_complete_days(spark: SparkSession, wh: Warehouse, listed: DataFrame, ledger: DataFrame, days: list) -> None:
    """Write a marker below ``signals/backlog`` for each of ``days`` whose files are all completed."""
    loaded = listed.where(F.col("run_date").isin(*days))
    open_days = loaded.join(led.completed_pairs(ledger), ["run_date", "feed"], "left_anti").select("run_date")
    complete = loaded.select("run_date").distinct().join(open_days, "run_date", "left_anti")
    complete.withColumn("written", F.current_timestamp()).coalesce(1).write.json(
        f"{wh.root}/signals/backlog/{uuid.uuid4().hex}"
    )


def file_report(spark: SparkSession, wh: Warehouse, listed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per landed file its status, and the rows and distinct keys that its work table holds for the day."""
    held = None
    # Half of a key's 32 bytes tells keys apart as surely, and is a quarter of its text.
    short = lambda key: F.substring(F.unhex(key), 1, 16)
    for feed, spec in FEEDS.items():
        rows = (
            spark.table(ensure_work_table(spark, wh, spec))
            .groupBy("run_date")
            .agg(F.count(F.lit(1)).alias("rows_loaded"), F.countDistinct(short(spec.key_name)).alias("distinct_keys"))
            .withColumn("feed", F.lit(feed))
        )
        held = rows if held is None else held.unionByName(rows)
    status = ledger.select("run_date", F.col("notebook_name").alias("feed"), "status")
    completed = F.col("status") == led.COMPLETED
    return (
        listed.select("run_date", "feed")
        .distinct()
        .join(status, ["run_date", "feed"], "left")
        .join(held, ["run_date", "feed"], "left")
        .select(
            "run_date",
            "feed",
            "status",
            *[F.when(completed, F.coalesce(c, F.lit(0))).otherwise(0).alias(c) for c in ("rows_loaded", "distinct_keys")],
        )
    )


def landing_backlog_load(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load a landing folder of CSV drops into the work tables, each file once."""
    return load_backlog(spark, folder, warehouse or Warehouse.scratch(spark, "backlog")).files


def rescue_unreadable_values(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load a landing folder and count the fields that don't fit their feed's columns.

    Their original text stays in the warehouse, in one table of rescued fields per feed.
    """
    wh = warehouse or Warehouse.scratch(spark, "rescue")
    load_backlog(spark, folder, wh)
    return rescued_counts(spark, wh)
