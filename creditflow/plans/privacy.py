"""Erasing members from the stored tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditflow.feeds import FEEDS, SCORED_FEEDS
from creditflow.plans.backlog import keep_rescued, rescue_table
from creditflow.plans.ingest import ensure_work_table, load_all_drops, load_cleaned
from creditflow.sources.catalog import Warehouse, publish_table
from creditflow.sources.landing import Landing

REPORT_SCHEMA = "table_name string, run_date date, rows_before bigint, rows_removed bigint"


def former_borrowers(loans: DataFrame) -> DataFrame:
    """Members all of whose loan rows are fully paid."""
    paid = F.coalesce(F.lower(F.trim("loan_status")) == "fully paid", F.lit(False))
    return (
        loans.where("mem_id <> 'null'")
        .groupBy(F.col("mem_id").alias("member_id"))
        .agg(F.bool_and(paid).alias("all_paid"))
        .where("all_paid")
        .select("member_id")
    )


def erase_rescued(spark: SparkSession, wh: Warehouse, feed: str, members: DataFrame) -> None:
    """Remove the members' fields that did not fit their columns, which are stored as text."""
    name = rescue_table(wh, feed)
    if spark.catalog.tableExists(name.replace("`", "")):
        rows = spark.table(name)
        touched = [r[0] for r in rows.join(members, "member_id", "left_semi").select("run_date").distinct().collect()]
        if touched:
            left = without_members(rows.where(F.col("run_date").isin(*touched)), members)
            keep_rescued(spark, wh, feed, left, touched)


def without_members(rows: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of ``rows (member_id, run_date, ...)`` that belong to none of ``members``, together by day.

    A mark for every day and member to erase is sorted in among the rows, so these are
    shuffled once, for the removal and for writing them by day.
    """
    key = ["run_date", "member_id"]
    marks = rows.select(*key).join(members, "member_id", "left_semi").distinct().withColumn("erased", F.lit(True))
    marked = rows.unionByName(marks, allowMissingColumns=True).repartitionByRange(*key)
    erased = F.max("erased").over(Window.partitionBy(*key))
    return marked.withColumn("erased", erased).where("erased IS NULL").select(*rows.columns)


def erase_members(spark: SparkSession, wh: Warehouse, members: DataFrame) -> DataFrame:
    """Remove the rows of ``members (member_id)`` from the work tables and the published scores.

    Returns the rows before and the rows removed per table and day.  Days without
    such rows are left as they are; each other day is switched to its remaining rows,
    so a stopped run leaves a day either as before or fully erased.  The files that
    held the former rows are no longer part of any table, but stay in storage until
    its own clean-up deletes them, which a privacy request needs as well.
    """
    members = members.where(F.col("member_id").isNotNull()).distinct()

    def erase(feed: str) -> list[tuple]:
        spec = FEEDS[feed]
        rows = spark.table(ensure_work_table(spark, wh, spec))
        marked = rows.select("run_date", "member_id").join(members.withColumn("erased", F.lit(True)), "member_id", "left")
        # One entry per load date.
        days = marked.groupBy("run_date").agg(F.count(F.lit(1)), F.count("erased")).collect()
        touched = [day for day, _, removed in days if removed]
        if touched:
            left = without_members(rows.where(F.col("run_date").isin(*touched)), members)
            load_cleaned(spark, wh, feed, left, touched)
        erase_rescued(spark, wh, feed, members)
        return [(spec.table, *day) for day in days]

    with ThreadPoolExecutor(len(SCORED_FEEDS)) as pool:
        report = [row for rows in pool.map(erase, SCORED_FEEDS) for row in rows]
    scores = wh.cooked("customers_loan_score")
    if spark.catalog.tableExists(scores.replace("`", "")):
        published = spark.table(scores)
        left = published.join(members, "member_id", "left_anti").select(*published.columns)
        publish_table(left, scores, wh.cooked_path("customers_loan_score"))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def erase_member_data(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Erase the former borrowers from all work tables; report what went per table and day.

    A given warehouse is taken as it is; otherwise a new one is filled with every drop.
    """
    land = Landing(spark, data_dir)
    wh = warehouse or Warehouse.scratch(spark, "erase")
    if warehouse is None:
        with ThreadPoolExecutor(len(SCORED_FEEDS)) as pool:
            list(pool.map(lambda feed: load_all_drops(spark, land, wh, feed), SCORED_FEEDS))
    return erase_members(spark, wh, former_borrowers(land.raw("loan_details")))
