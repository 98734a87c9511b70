"""Loading drops into the work tables and keeping the run ledger.

* :func:`load_feed` cleans one drop and writes it to its date-partitioned work
  table, then registers the partition in the catalog.
* :func:`commit_ledger` stores a new ledger version at a new location and
  swaps the catalog table to it in one metadata operation, so readers see the
  old ledger or the new one, never a half-written mix.
* :func:`run_daily_load` is the daily ingest: list arrivals, skip feeds already
  completed for the day, load the rest, record every outcome.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditflow.feeds import FEEDS, FeedSpec
from creditflow.operators import ledger as led
from creditflow.operators.cleaning import clean_feed, split_invalid_loans
from creditflow.sources.catalog import (
    Warehouse,
    brought_together,
    create_database,
    create_external_table,
    publish_table,
    read_snapshot,
    replace_partition,
    replace_partitions,
    replace_table,
)
from creditflow.sources.landing import FileLanding, Landing

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("notebook_name", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def ensure_work_table(spark: SparkSession, wh: Warehouse, spec: FeedSpec) -> str:
    """Declare the work database and the feed's partitioned table if absent."""
    create_database(spark, wh.work_db, f"{wh.root}/work")
    name = wh.work(spec.table)
    create_external_table(spark, name, spec.clean_schema, wh.work_path(spec.table))
    return name


def load_feed(spark: SparkSession, wh: Warehouse, feed: str, raw: DataFrame, run_date: dt.date) -> str:
    """Clean one drop and make it the day's partition of its work table.

    Loading a day again replaces it, so a retry after any failure, or with
    another or an empty drop, leaves exactly the last drop's rows.
    """
    spec = FEEDS[feed]
    name = ensure_work_table(spark, wh, spec)
    path = f"{wh.root}/work/{spec.table}-loads/{run_date}/{uuid.uuid4().hex}"
    replace_partition(spark, name, clean_feed(raw, spec, run_date), path, "run_date", run_date)
    return name


def load_feeds(
    spark: SparkSession,
    wh: Warehouse,
    drops: dict[str, DataFrame],
    run_date: dt.date,
    parallelism: int = 6,
) -> dict[str, Exception | None]:
    """Load several feeds' drops for one day as concurrent Spark jobs.

    Each feed writes its own table, so the jobs are independent; submitting
    them from separate threads lets Spark schedule their tasks side by side.
    Returns each feed's error (None when it loaded).
    """
    for feed in drops:
        ensure_work_table(spark, wh, FEEDS[feed])

    def run(feed: str) -> Exception | None:
        try:
            load_feed(spark, wh, feed, drops[feed], run_date)
            return None
        except Exception as exc:  # reported per feed to the caller
            return exc

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(drops)))) as pool:
        return dict(zip(drops, pool.map(run, list(drops))))


def load_cleaned(spark: SparkSession, wh: Warehouse, feed: str, cleaned: DataFrame, days: list[dt.date]) -> str:
    """Make the rows of ``cleaned`` the content of ``days`` in the feed's work table, in one job.

    Each task writes one file per day it has rows of, so those of a day should lie together.
    """
    spec = FEEDS[feed]
    name = ensure_work_table(spark, wh, spec)
    path = f"{wh.root}/work/{spec.table}-loads/{uuid.uuid4().hex}"
    replace_partitions(spark, name, cleaned.select(*spec.clean_columns), path, "run_date", days, together=True)
    return name


def load_all_drops(spark: SparkSession, land: Landing, wh: Warehouse, feed: str, raw: DataFrame | None = None) -> str:
    """Load every landed drop of a feed (or the rows ``raw`` of it), each as its own day."""
    raw = land.raw(feed) if raw is None else raw
    days = [r[0] for r in land.load_dates((feed,)).collect() if r[0] is not None]
    # The rows are brought together before they are cleaned: surrogate keys would double what is shuffled.
    by_day = brought_together(raw, "load_date")
    return load_cleaned(spark, wh, feed, clean_feed(by_day, FEEDS[feed], F.col("load_date")), days)


def work_rows(spark: SparkSession, wh: Warehouse, feed: str, run_date: dt.date) -> DataFrame:
    """The work-table rows of one day, in the work table's column order."""
    spec = FEEDS[feed]
    return read_snapshot(spark, wh.work(spec.table), run_date).select(*spec.clean_columns)


def ingest_day(
    spark: SparkSession, data_dir: str, feed: str, day: dt.date | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load one drop of ``feed`` from landed tables into a work table; return the day's rows."""
    land = Landing(spark, data_dir)
    d = day if day is not None else land.latest_load_date((feed,))
    wh = warehouse or Warehouse.scratch(spark, "ingest")
    load_feed(spark, wh, feed, land.raw_day(feed, d), d)
    return work_rows(spark, wh, feed, d)


def ingest_customer_feed(
    spark: SparkSession, data_dir: str, day: dt.date | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean one day's customer feed into ``customer_details``."""
    return ingest_day(spark, data_dir, "loan_customer_data", day, warehouse)


def ingest_account_feed(
    spark: SparkSession, data_dir: str, day: dt.date | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean one day's account feed into ``account_details``."""
    return ingest_day(spark, data_dir, "account_details", day, warehouse)


def ingest_loan_feed(
    spark: SparkSession, data_dir: str, day: dt.date | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean one day's loan feed into ``loan_details``."""
    return ingest_day(spark, data_dir, "loan_details", day, warehouse)


def ingest_defaulter_feed(
    spark: SparkSession, data_dir: str, day: dt.date | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean one day's credit-history feed into ``defaulter_details``."""
    return ingest_day(spark, data_dir, "loan_defaulters", day, warehouse)


def ingest_payment_feed(
    spark: SparkSession, data_dir: str, day: dt.date | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean one day's payment feed into ``payment_details``."""
    return ingest_day(spark, data_dir, "loan_payment", day, warehouse)


def ingest_investor_feed(
    spark: SparkSession, data_dir: str, day: dt.date | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean one day's investor feed into ``investor_details``."""
    return ingest_day(spark, data_dir, "loan_investors", day, warehouse)


# Run ledger ------------------------------------------------------------------------


def ledger_table(wh: Warehouse) -> str:
    return wh.work("run_ledger")


def current_ledger(spark: SparkSession, wh: Warehouse, seed: DataFrame | None = None) -> DataFrame:
    """The warehouse's ledger; on first use it is initialised from ``seed``."""
    name = ledger_table(wh)
    create_database(spark, wh.work_db, f"{wh.root}/work")
    if not spark.catalog.tableExists(name.replace("`", "")):
        base = seed if seed is not None else spark.createDataFrame([], LEDGER_SCHEMA)
        commit_ledger(spark, wh, base)
    return spark.table(name)


def commit_ledger(spark: SparkSession, wh: Warehouse, new_ledger: DataFrame) -> DataFrame:
    """Store ``new_ledger`` as a new version and point the ledger table at it.

    The new version goes to a fresh folder, never over the files it was
    computed from; the switch is a single catalog update.
    """
    create_database(spark, wh.work_db, f"{wh.root}/work")
    path = f"{wh.root}/ledger/version-{uuid.uuid4().hex}"
    return replace_table(
        spark, ledger_table(wh), new_ledger.select("run_date", "notebook_name", "status"), path
    )


def upsert_ledger(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Mark every pending arrival completed in a new version of the ledger."""
    land = Landing(spark, data_dir)
    wh = warehouse or Warehouse.scratch(spark, "ledger")
    current = current_ledger(spark, wh, land.ledger())
    updates = led.completion_updates(led.pending_feeds(land.listing(), current))
    return commit_ledger(spark, wh, led.upsert_ledger(current, updates))


@dataclass
class DailyLoadResult:
    """Outcome of one daily load: the new ledger and the feeds that failed."""

    ledger: DataFrame
    day: dt.date
    completed: list[str] = field(default_factory=list)
    failed: list[str] = field(default_factory=list)
    errors: dict[str, str] = field(default_factory=dict)

    @property
    def ok(self) -> bool:
        return not self.failed


def latest_pending_day(land: Landing | FileLanding, ledger: DataFrame | None = None) -> dt.date | None:
    """The latest day with a feed still to load; if there is none, the latest day with arrivals."""
    listing = land.listing()
    pending = led.pending_feeds(listing, land.ledger() if ledger is None else ledger).where(F.col("feed").isin(*FEEDS))
    pending = pending.agg(F.max("run_date")).first()[0]
    return pending or led.arrivals(listing).agg(F.max("run_date")).first()[0]


def run_daily_load(
    spark: SparkSession,
    land: Landing | FileLanding,
    wh: Warehouse,
    day: dt.date,
    signal: bool = True,
) -> DailyLoadResult:
    """Load every feed that arrived on ``day`` and is not completed yet.

    Pending names that are not a known feed, and feeds whose load raises, are
    recorded as failed and the run goes on.  The ledger is replaced in one
    step; a completion signal is written only when every pending feed loaded.
    """
    ledger = current_ledger(spark, wh, land.ledger())
    arrived = led.arrivals(land.listing()).where(F.col("run_date") == F.lit(day))
    pending = arrived.select("run_date", "feed").distinct().join(
        led.completed_pairs(ledger), ["run_date", "feed"], "left_anti"
    )
    # One name per pending file of the day: a handful of rows, not data.
    names = sorted(r["feed"] for r in pending.select("feed").collect())
    result = DailyLoadResult(ledger=ledger, day=day)
    for feed in names:
        if feed not in FEEDS:
            result.failed.append(feed)
            result.errors[feed] = "unknown feed"
    errors = load_feeds(spark, wh, {f: land.raw_day(f, day) for f in names if f in FEEDS}, day)
    for feed, exc in errors.items():
        if exc is None:
            result.completed.append(feed)
        else:
            result.failed.append(feed)
            result.errors[feed] = str(exc)
    outcomes = [(day, f, led.COMPLETED) for f in result.completed] + [(day, f, led.FAILED) for f in result.failed]
    updates = spark.createDataFrame(outcomes, LEDGER_SCHEMA)
    result.ledger = commit_ledger(spark, wh, led.upsert_ledger(ledger, updates))
    if signal and result.ok:
        write_signal(spark, wh, f"ingest-{day.isoformat()}")
    return result


def write_signal(spark: SparkSession, wh: Warehouse, name: str) -> str:
    """Write this run's completion marker, a new folder below ``signals/<name>``.

    Downstream jobs wait for a marker of the run they follow; one of an earlier
    run of the same day is no sign that this run is complete.
    """
    path = f"{wh.root}/signals/{name}/{uuid.uuid4().hex}"
    spark.createDataFrame([(dt.datetime.now(dt.timezone.utc).isoformat(),)], "written string").write.mode(
        "ignore"
    ).json(path)
    return path


def daily_feed_load(
    spark: SparkSession, data_dir: str, day: dt.date | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run one day's ingest; a warehouse without a ledger starts from the landed one.

    In a lasting warehouse a second run finds the day completed and loads nothing.
    """
    land = Landing(spark, data_dir)
    d = day if day is not None else latest_pending_day(land)
    wh = warehouse or Warehouse.scratch(spark, "daily")
    return run_daily_load(spark, land, wh, d).ledger


def rerun_feed_load(
    spark: SparkSession, data_dir: str, day: dt.date | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load a day's loan feed, then retry it: the day's partition holds it once.

    The retry switches the day's partition to its own rows and records the day
    completed.
    """
    land = Landing(spark, data_dir)
    d = day if day is not None else land.latest_load_date(("loan_details",))
    wh = warehouse or Warehouse.scratch(spark, "rerun")
    ledger = current_ledger(spark, wh, land.ledger())
    load_feed(spark, wh, "loan_details", land.raw_day("loan_details", d), d)
    load_feed(spark, wh, "loan_details", land.raw_day("loan_details", d), d)
    done = spark.createDataFrame([(d, "loan_details", led.COMPLETED)], LEDGER_SCHEMA)
    commit_ledger(spark, wh, led.upsert_ledger(ledger, done))
    return work_rows(spark, wh, "loan_details", d)


def quarantine_invalid_loans(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load valid loan rows of every drop; quarantine the rest with a reason.

    Valid rows go to the ``loan_details`` work table (each under its own
    ``run_date``), invalid ones to ``loan_quarantine``; the quarantine is
    returned.
    """
    land = Landing(spark, data_dir)
    wh = warehouse or Warehouse.scratch(spark, "quarantine")
    valid, invalid = split_invalid_loans(land.raw("loan_details"))
    load_all_drops(spark, land, wh, "loan_details", valid)
    rejected = invalid.select("loan_id", "mem_id", "acc_id", "load_date", "reason")
    return publish_table(rejected, wh.work("loan_quarantine"), wh.work_path("loan_quarantine"))


def sync_ledger_to_database(
    ledger: DataFrame,
    url: str,
    table: str,
    day: dt.date,
    options: dict | None = None,
) -> DataFrame:
    """Append the run ledger to a database table and read one day back through the database.

    The day filter runs inside the database (a pushed query), so only that
    day's rows travel back.  Connection options (driver, user, password, ...)
    come from the caller.
    """
    from creditflow.sources.jdbc import append_jdbc, read_jdbc_query

    append_jdbc(ledger.select("run_date", "notebook_name", "status"), url, table, options)
    query = (
        f"SELECT run_date, notebook_name, status FROM {table} "
        f"WHERE run_date = DATE '{dt.date.fromisoformat(str(day)).isoformat()}'"
    )
    return read_jdbc_query(ledger.sparkSession, url, query, options)
