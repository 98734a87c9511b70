"""Publishing customer summaries and the end-to-end daily run."""

from __future__ import annotations

import datetime as dt
import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from creditflow.feeds import CUSTOMERS, FEEDS, SCORED_FEEDS
from creditflow.functions.scorecard import DEFAULT_CARD, Scorecard
from creditflow.operators import customers as cust
from creditflow.plans.ingest import (
    DailyLoadResult,
    current_ledger,
    ensure_work_table,
    latest_pending_day,
    load_all_drops,
    run_daily_load,
    write_signal,
)
from creditflow.plans.scoring import score_and_publish
from creditflow.sources.catalog import Warehouse, create_database, publish_table
from creditflow.sources.landing import FileLanding, Landing

#: Published summary tables and the operator that fills each.
SUMMARY_TABLES = {
    "customers_total_count": cust.customer_counts,
    "customers_premium_count": cust.premium_counts,
    "customers_premium_status": cust.premium_percentage,
    "customers_age_range": cust.premium_age_counts,
    "customers_avg_age": cust.average_age,
}


def publish_summaries(spark: SparkSession, wh: Warehouse) -> dict[str, DataFrame]:
    """Rebuild every summary table from ``customer_details`` (all load dates).

    Each table is overwritten on every run, so a rerun never leaves stale
    content behind.
    """
    ensure_work_table(spark, wh, CUSTOMERS)
    create_database(spark, wh.cooked_db, f"{wh.root}/cooked")
    customers = spark.table(wh.work(CUSTOMERS.table))
    return {
        name: publish_table(fn(customers), wh.cooked(name), wh.cooked_path(name))
        for name, fn in SUMMARY_TABLES.items()
    }


def publish_customer_summaries(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the customer drops, publish the five summary tables, return the premium share."""
    wh = warehouse or Warehouse.scratch(spark, "summaries")
    load_all_drops(spark, Landing(spark, data_dir), wh, CUSTOMERS.name)
    return publish_summaries(spark, wh)["customers_premium_status"]


@dataclass
class DailyRunResult:
    load: DailyLoadResult
    summaries: dict[str, DataFrame]
    scores: DataFrame


class FeedsFailed(UserWarning):
    """Some of the day's feeds could not be loaded; the other results stand."""


def run_day(
    spark: SparkSession,
    land: Landing | FileLanding,
    wh: Warehouse,
    day: dt.date,
    card: Scorecard = DEFAULT_CARD,
) -> DailyRunResult:
    """Ingest pending feeds, publish summaries, then score and publish ``day``.

    Failed feeds are recorded in the ledger and the later steps still run on
    the work tables as they are.  The result names them beside the scores, and a
    :class:`FeedsFailed` warning does so too.  The completion signal is written only
    when every step succeeded.
    """
    load = run_daily_load(spark, land, wh, day, signal=False)
    summaries = publish_summaries(spark, wh)
    for f in SCORED_FEEDS:
        ensure_work_table(spark, wh, FEEDS[f])
    scores = score_and_publish(spark, wh, day, card)
    if load.ok:
        write_signal(spark, wh, f"daily-{day.isoformat()}")
    else:
        warnings.warn(f"feeds failed on {day}: {load.errors}", FeedsFailed, stacklevel=2)
    return DailyRunResult(load=load, summaries=summaries, scores=scores)


def daily_run(spark: SparkSession, folder: str, day: dt.date | None = None, warehouse: Warehouse | None = None) -> DataFrame:
    """Run one day on the CSV files that arrived in ``folder``; returns its graded scores.

    Without ``day`` it is the latest one with a file still to load.
    """
    land, wh = FileLanding(spark, folder), warehouse or Warehouse.scratch(spark, "day")
    return run_day(spark, land, wh, day or latest_pending_day(land, current_ledger(spark, wh))).scores
