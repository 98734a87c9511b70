"""Scoring jobs: one day's snapshot (or many days at once) to points and grades."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.feeds import FEEDS, SCORED_FEEDS
from creditflow.functions.scorecard import DEFAULT_CARD, Scorecard
from creditflow.operators import counted_scores as counted
from creditflow.operators import scoring as sc
from creditflow.operators.cleaning import clean_feed
from creditflow.operators.history import known_rows
from creditflow.plans.ingest import load_feeds
from creditflow.sources.catalog import (
    Warehouse,
    create_database,
    create_external_table,
    publish_table,
    read_snapshot,
    replace_partitions,
    stored_values,
)
from creditflow.sources.landing import Landing


def _snapshot(spark: SparkSession, data_dir: str, day: dt.date | None) -> sc.Snapshot:
    land = Landing(spark, data_dir)
    d = day if day is not None else land.latest_load_date(SCORED_FEEDS)
    return land.snapshot(d)


def payment_points(spark: SparkSession, data_dir: str, day: dt.date | None = None, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Payment behaviour points of one day's borrowers."""
    snap = _snapshot(spark, data_dir, day)
    return sc.payment_points(snap.payments, snap.customers, card)


def default_points(spark: SparkSession, data_dir: str, day: dt.date | None = None, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Credit-history points of one day's borrowers."""
    return sc.default_points(_snapshot(spark, data_dir, day), card)


def financial_points(spark: SparkSession, data_dir: str, day: dt.date | None = None, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Financial-health points of one day's borrowers."""
    return sc.financial_points(_snapshot(spark, data_dir, day), card)


def score_components(spark: SparkSession, data_dir: str, day: dt.date | None = None, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """The three weighted score components of one day's borrowers."""
    return sc.score_components(_snapshot(spark, data_dir, day), card)


def loan_scores(spark: SparkSession, data_dir: str, day: dt.date | None = None, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Total loan score of one day's borrowers."""
    return sc.loan_scores(_snapshot(spark, data_dir, day), card)


def loan_grades(spark: SparkSession, data_dir: str, day: dt.date | None = None, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Graded scores of one day computed straight from the landed drops (no writes)."""
    return sc.loan_grade(_snapshot(spark, data_dir, day), card)


def loan_grades_documented(spark: SparkSession, data_dir: str, day: dt.date | None = None, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """One day's scores graded with the documented bands."""
    return sc.loan_grade_documented(_snapshot(spark, data_dir, day), card)


def off_baseline_payments(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """Payment-point rows departing from the 500-point baseline."""
    return sc.off_baseline_payments(payment_points(spark, data_dir, day))


def ungraded_borrowers(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """Graded rows with no grade."""
    return sc.ungraded_borrowers(loan_grades(spark, data_dir, day))


def grade_a_borrowers(spark: SparkSession, data_dir: str, day: dt.date | None = None, grades=("A",)) -> DataFrame:
    """Graded rows with one of ``grades`` (default A)."""
    return sc.borrowers_with_grade(loan_grades(spark, data_dir, day), grades)


def score_fanout_by_member(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """Members whose score rows multiply through the joins."""
    return counted.score_fanout_by_member(counted.counted_scores(_snapshot(spark, data_dir, day)))


def grade_distribution_by_country(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """Score rows and mean score per (country, grade)."""
    return counted.grade_distribution_by_country(counted.counted_grades(_snapshot(spark, data_dir, day)))


def approx_score_quantiles_by_country(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """Median and 90th percentile of scores per country."""
    return counted.score_quantiles_by_country(counted.counted_scores(_snapshot(spark, data_dir, day)))


#: What identifies a record within a member's rows of each scored feed.
RECORDS = {
    "loan_payment": ("loan_id",),
    "loan_customer_data": ("cust_id",),
    "loan_defaulters": ("loan_id",),
    "loan_details": ("loan_id",),
    "account_details": ("acc_id", "loan_id"),
}


def member_score_history(spark: SparkSession, data_dir: str, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Each member's mean score and grades on every load date that brought news of them.

    A member is scored on the newest version of every record known by that date, so
    later drops never change earlier rows.
    """
    land = Landing(spark, data_dir)
    raw = {f: land.raw(f) for f in SCORED_FEEDS}
    news = reduce(DataFrame.unionByName, (r.select("mem_id", "load_date") for r in raw.values()))
    news = news.where(F.col("mem_id").isNotNull()).distinct()
    known = {
        f: clean_feed(known_rows(r, news, "mem_id", RECORDS[f]), FEEDS[f], F.col("load_date")) for f, r in raw.items()
    }
    snap = sc.Snapshot(
        payments=known["loan_payment"],
        customers=known["loan_customer_data"],
        defaulters=known["loan_defaulters"],
        loans=known["loan_details"],
        accounts=known["account_details"],
        by=("run_date",),
    )
    scores = counted.mean_member_scores(counted.counted_scores(snap, card), card, snap.by)
    return scores.select(
        "member_id", F.col("run_date").alias("score_date"), "loan_score", "loan_final_grade", "documented_grade"
    )


def grade_migration(
    spark: SparkSession, data_dir: str, before: dt.date | None = None, after: dt.date | None = None
) -> DataFrame:
    """Changes of members' grades between two dates, by default the latest load date and 30 days earlier."""
    after = after or Landing(spark, data_dir).latest_load_date(SCORED_FEEDS)
    before = before or after - dt.timedelta(days=30)
    return sc.grade_migration(member_score_history(spark, data_dir), before, after)


def score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge-offs after each member's first score, per grade and grade bands."""
    return sc.score_backtest(member_score_history(spark, data_dir), Landing(spark, data_dir).raw("loan_details"))


# Scoring from the work tables ------------------------------------------------------


def work_snapshot(spark: SparkSession, wh: Warehouse, day: dt.date) -> sc.Snapshot:
    """The five scored work tables pruned to one ``run_date`` partition."""
    t = {f: read_snapshot(spark, wh.work(FEEDS[f].table), day) for f in SCORED_FEEDS}
    return sc.Snapshot(
        payments=t["loan_payment"],
        customers=t["loan_customer_data"],
        defaulters=t["loan_defaulters"],
        loans=t["loan_details"],
        accounts=t["account_details"],
    )


def score_and_publish(
    spark: SparkSession, wh: Warehouse, day: dt.date, card: Scorecard = DEFAULT_CARD
) -> DataFrame:
    """Grade one day from the work tables and publish ``customers_loan_score``.

    The published table is replaced on every run; the day is an argument,
    never the clock.
    """
    graded = sc.loan_grade(work_snapshot(spark, wh, day), card)
    create_database(spark, wh.cooked_db, f"{wh.root}/cooked")
    return publish_table(graded, wh.cooked("customers_loan_score"), wh.cooked_path("customers_loan_score"))


def loan_score_run(
    spark: SparkSession,
    data_dir: str,
    day: dt.date | None = None,
    card: Scorecard = DEFAULT_CARD,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the day's five scored drops, score and grade them, publish the result."""
    land = Landing(spark, data_dir)
    d = day if day is not None else land.latest_load_date(SCORED_FEEDS)
    wh = warehouse or Warehouse.scratch(spark, "score")
    errors = load_feeds(spark, wh, {f: land.raw_day(f, d) for f in SCORED_FEEDS}, d)
    failed = {f: e for f, e in errors.items() if e is not None}
    if failed:
        raise RuntimeError(f"could not load {sorted(failed)} for {d}") from next(iter(failed.values()))
    return score_and_publish(spark, wh, d, card)


def days_to_score(spark: SparkSession, land: Landing, table: str, by: str) -> list[dt.date]:
    """Load dates that are no partition of ``table`` yet; one entry per drop day."""
    done = stored_values(spark, table, by)
    return sorted(r[0] for r in land.load_dates(SCORED_FEEDS).collect() if r[0] is not None and str(r[0]) not in done)


def snapshot_of_days(land: Landing, days: list[dt.date]) -> sc.Snapshot:
    """The scored feeds of several days, each to be scored against its own drops."""
    w = {f: land.work(f).where(F.col("run_date").isin(*days)) for f in SCORED_FEEDS}
    return sc.Snapshot(
        payments=w["loan_payment"],
        customers=w["loan_customer_data"],
        defaulters=w["loan_defaulters"],
        loans=w["loan_details"],
        accounts=w["account_details"],
        by=("run_date",),
    )


def backfill_scores(
    spark: SparkSession,
    land: Landing,
    wh: Warehouse,
    card: Scorecard = DEFAULT_CARD,
    days_per_job: int = 31,
) -> DataFrame:
    """Score every load date not yet stored, each against its own snapshot.

    Days are scored together, joining on (run_date, member) so the whole
    batch shares one shuffle per input.  Each ``score_date`` partition is
    switched to its new rows; a restart skips stored days.
    """
    create_database(spark, wh.cooked_db, f"{wh.root}/cooked")
    name = wh.cooked("customers_loan_score_history")
    path = wh.cooked_path("customers_loan_score_history")
    schema = "member_id string, first_name string, last_name string, state string, country string, loan_score double, loan_final_grade string, score_date date"
    create_external_table(spark, name, spark.createDataFrame([], schema).schema, path, ("score_date",))
    todo = days_to_score(spark, land, name, "score_date")
    for i in range(0, len(todo), days_per_job):
        batch = todo[i : i + days_per_job]
        snap = snapshot_of_days(land, batch)
        graded = sc.loan_grade(snap, card).withColumnRenamed("run_date", "score_date")
        replace_partitions(spark, name, graded, f"{path}-runs/{uuid.uuid4().hex}", "score_date", batch)
    return spark.table(name).select(*sc.GRADED_COLS, "score_date")


def loan_score_backfill(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Score and grade every load date not yet in the date-partitioned history table."""
    return backfill_scores(spark, Landing(spark, data_dir), warehouse or Warehouse.scratch(spark, "backfill"))


def score_quantiles_over_time(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Spread of the loan scores over the 30 days up to each load date.

    Every load date is summarised once in the table ``loan_score_counts``; spans are
    answered from these summaries, and a new day leaves those of earlier days alone.
    """
    land, wh = Landing(spark, data_dir), warehouse or Warehouse.scratch(spark, "quantiles")
    create_database(spark, wh.cooked_db, f"{wh.root}/cooked")
    name, path = wh.cooked("loan_score_counts"), wh.cooked_path("loan_score_counts")
    schema = spark.createDataFrame([], "loan_score double, copies bigint, run_date date").schema
    create_external_table(spark, name, schema, path)
    todo = days_to_score(spark, land, name, "run_date")
    if todo:
        summaries = counted.score_summaries(counted.counted_scores(snapshot_of_days(land, todo)))
        replace_partitions(spark, name, summaries, f"{path}-runs/{uuid.uuid4().hex}", "run_date", todo)
    return counted.rolling_quantiles(spark.table(name))
