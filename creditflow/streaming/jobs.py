"""Streaming jobs over drop folders: each run consumes what has landed and stops.

Every job takes the folders it reads and writes as arguments and keeps its
progress in a checkpoint folder, so calling it again after new drops land (or
after a crash) continues from the last committed batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from creditflow.feeds import INVESTORS, LOANS, PAYMENTS
from creditflow.sources.catalog import Warehouse, create_database
from creditflow.streaming import aggregates as agg
from creditflow.streaming.ingest import StreamPaths, run_feed_ingest
from creditflow.streaming.live_scores import LiveScores, run_live_scores

_LEDGER_DROP_SCHEMA = T.StructType(
    [
        T.StructField("notebook_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("run_date", T.DateType()),
    ]
)


def _with_load_date(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("load_date", T.DateType())])


@dataclass(frozen=True)
class StreamTables:
    """Catalog database and storage root for published streaming results."""

    database: str
    root: str

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"


def run_ledger_status(
    spark: SparkSession, ledger_landing: str, out: StreamTables, checkpoint: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Keep the current status per (run_date, feed) while ledger drops stream in."""
    create_database(spark, out.database, out.root)
    stream = (
        spark.readStream.schema(_LEDGER_DROP_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(ledger_landing)
    )
    name = out.table("ledger_status")
    agg.run_complete_to_table(
        spark, agg.ledger_status(stream), name, f"{out.root}/ledger_status", checkpoint, "ledger_status"
    )
    return spark.table(name)


def run_daily_funding_totals(
    spark: SparkSession,
    investor_landing: str,
    out: StreamTables,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    retention: str | None = None,
) -> DataFrame:
    """Running shares, funded total and distinct investors per drop day.

    Two stateful queries read the same drops: one sums per day, one keeps
    the (day, investor) pairs seen so far (evicted after ``retention`` when
    drops arrive in day order); the published tables join on day.
    """
    create_database(spark, out.database, out.root)
    schema = _with_load_date(INVESTORS.raw_schema)

    def source() -> DataFrame:
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(
            investor_landing
        )

    funding, investors = out.table("drop_funding"), out.table("drop_investors")
    agg.run_complete_to_table(
        spark, agg.drop_funding(source()), funding, f"{out.root}/drop_funding", f"{checkpoint}/funding", "drop_funding"
    )
    agg.run_complete_to_table(
        spark,
        agg.drop_investors(source(), retention),
        investors,
        f"{out.root}/drop_investors",
        f"{checkpoint}/investors",
        "drop_investors",
    )
    f, i = spark.table(funding), spark.table(investors)
    return f.join(i, "load_date", "left").selectExpr(
        "load_date", "shares", "funded_total", "coalesce(investors, 0L) AS investors"
    )


def run_late_payment_windows(
    spark: SparkSession,
    payment_landing: str,
    sink: str,
    checkpoint: str,
    watermark: str = "14 days",
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Weekly payment counts by last payment date, dropping rows behind the watermark."""
    schema = _with_load_date(PAYMENTS.raw_schema)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(
        payment_landing
    )
    agg.run_append_to_folder(agg.weekly_payment_windows(stream, watermark), sink, checkpoint, "late_payment_windows")
    return spark.read.parquet(sink)


# Jobs of (spark, folder) that keep results and progress in a warehouse -------------


def _kept(spark: SparkSession, warehouse: Warehouse | None, name: str) -> tuple[StreamTables, str]:
    wh = warehouse or Warehouse.scratch(spark, name)
    return StreamTables(wh.cooked_db, f"{wh.root}/cooked"), f"{wh.root}/progress/{name}"


def follow_loan_drops(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Clean the loan CSV drops below ``<folder>/load_date=<day>/`` that earlier runs have not taken."""
    tables, progress = _kept(spark, warehouse, "loan_drops")
    paths = StreamPaths(folder, f"{tables.root}/loan_drops", progress, f"{tables.root}/loan_drops_archive")
    return run_feed_ingest(spark, LOANS, paths, fmt="csv")


def follow_ledger_status(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Current status per day and feed from the ledger drops in ``folder``."""
    return run_ledger_status(spark, folder, *_kept(spark, warehouse, "ledger_status"))


def follow_funding_totals(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Funding totals per drop day from the investor drops in ``folder``."""
    return run_daily_funding_totals(spark, folder, *_kept(spark, warehouse, "funding_totals"))


def follow_payment_weeks(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Weekly payment counts from the payment drops in ``folder``."""
    tables, progress = _kept(spark, warehouse, "payment_weeks")
    return run_late_payment_windows(spark, folder, f"{tables.root}/payment_weeks", progress)


def follow_live_scores(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every member's current score, kept up from the Parquet drops below ``<folder>/<feed>/load_date=<day>/``."""
    wh = warehouse or Warehouse.scratch(spark, "live_scores")
    return run_live_scores(spark, folder, LiveScores(spark, wh), f"{wh.root}/progress/live_scores")
