"""Landed feed tables: one Parquet table per feed in a data folder.

Each raw feed table holds the rows of every drop, with the drop day in
``load_date``; the folder also holds the landing listing (``feed_files``) and
the run ledger (``run_ledger``).  :class:`Landing` gives typed access to them
and to the cleaned rows a work table would hold.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.feeds import FEEDS, SCORED_FEEDS
from creditflow.operators.cleaning import clean_feed
from creditflow.operators.ledger import arrivals
from creditflow.operators.snapshot import Snapshot
from creditflow.sources.feeds import landed_day, landed_rows, read_feed


@dataclass
class Landing:
    """Typed access to one data folder for the lifetime of a job.

    Each table is opened once per instance (its file listing and schema are
    read once), so a job that looks at a table several times sees one
    consistent set of files.
    """

    spark: SparkSession
    data_dir: str
    _opened: dict = field(default_factory=dict, repr=False, compare=False)

    def path(self, name: str) -> str:
        return f"{self.data_dir.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """A landed table as stored."""
        if name not in self._opened:
            self._opened[name] = self.spark.read.parquet(self.path(name))
        return self._opened[name]

    def raw(self, feed: str) -> DataFrame:
        """Every row of a feed, typed by position, with ``load_date``."""
        return landed_rows(self.table(feed), FEEDS[feed])

    def raw_day(self, feed: str, day: dt.date) -> DataFrame:
        """The raw rows of one drop of a feed."""
        return landed_day(self.table(feed), FEEDS[feed], day)

    def work(self, feed: str) -> DataFrame:
        """Cleaned rows of every drop, ``run_date`` = the drop's ``load_date``."""
        return clean_feed(self.raw(feed), FEEDS[feed], F.col("load_date"))

    def work_day(self, feed: str, day: dt.date) -> DataFrame:
        """Cleaned rows of one drop, as that day's work-table partition holds them."""
        return clean_feed(self.raw_day(feed, day), FEEDS[feed], day)

    def snapshot(self, day: dt.date) -> Snapshot:
        """The five scored feeds cleaned for one load date."""
        w = {f: self.work_day(f, day) for f in SCORED_FEEDS}
        return Snapshot(
            payments=w["loan_payment"],
            customers=w["loan_customer_data"],
            defaulters=w["loan_defaulters"],
            loans=w["loan_details"],
            accounts=w["account_details"],
        )

    def listing(self) -> DataFrame:
        return self.table("feed_files")

    def ledger(self) -> DataFrame:
        return self.table("run_ledger")

    def load_dates(self, feeds=SCORED_FEEDS) -> DataFrame:
        """Distinct load dates present in any of ``feeds``."""
        out = None
        for f in feeds:
            d = self.table(f).select("load_date").distinct()
            out = d if out is None else out.union(d)
        return out.distinct()

    def latest_load_date(self, feeds=SCORED_FEEDS, offset: int = 0) -> dt.date | None:
        """The most recent load date in ``feeds`` (``offset=1`` the one before).

        The latest date is one job of map-side maxima; earlier offsets rank the
        distinct dates, whose number is the number of drop days.
        """
        if offset == 0:
            out = None
            for f in feeds:
                m = self.table(f).agg(F.max("load_date").alias("d"))
                out = m if out is None else out.union(m)
            return out.agg(F.max("d")).first()[0]
        rows = (
            self.load_dates(feeds)
            .where(F.col("load_date").isNotNull())
            .orderBy(F.col("load_date").desc())
            .limit(offset + 1)
            .collect()
        )
        return rows[offset][0] if len(rows) > offset else None


def list_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """The landing listing (path, modification_time, length) of every file below ``folder``.

    Uses Spark's ``binaryFile`` source with only metadata columns selected, so
    file contents are never read.  Modification times come back in UTC
    wall-clock time.  Zero-length files are not listed by that source.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "modificationTime", "length")
    )
    return files.select(
        "path",
        F.to_utc_timestamp("modificationTime", F.current_timezone()).cast("timestamp_ntz").alias("modification_time"),
        "length",
    )


@dataclass
class FileLanding:
    """A folder in which feed files arrive, for jobs that load one day's arrivals.

    A file belongs to the UTC day on which it was last modified and to the feed it
    is named after.
    """

    spark: SparkSession
    folder: str

    def listing(self) -> DataFrame:
        return list_landing_files(self.spark, self.folder)

    def ledger(self) -> None:
        """There is none beside the files: a new warehouse starts with an empty one."""

    def raw_day(self, feed: str, day: dt.date) -> DataFrame:
        """The rows of all files of a feed that arrived on ``day``."""
        files = arrivals(self.listing()).where((F.col("feed") == feed) & (F.col("run_date") == F.lit(day)))
        # The names of one day's files of one feed.
        return read_feed(self.spark, sorted(r["path"] for r in files.select("path").collect()), FEEDS[feed])
