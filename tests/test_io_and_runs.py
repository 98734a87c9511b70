"""Writes really land and read back: work tables, reruns, ledger versions, backfill, streams."""

import datetime as dt
import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F

from creditflow.feeds import LOANS
from creditflow.plans import daily, ingest, scoring
from creditflow.sources.catalog import Warehouse, publish_table, read_snapshot, shared_dir
from creditflow.sources.landing import Landing
from creditflow.streaming.ingest import ReusedPathError, StreamPaths, run_feed_ingest


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_loading_a_day_again_leaves_its_last_drop_once(spark, small_dir):
    land = Landing(spark, small_dir)
    day = land.latest_load_date(("loan_details",))
    wh = Warehouse.scratch(spark, "test-rerun")
    raw = land.raw_day("loan_details", day)
    for _ in range(2):
        ingest.load_feed(spark, wh, "loan_details", raw, day)
        assert _bag(ingest.work_rows(spark, wh, "loan_details", day)) == _bag(land.work_day("loan_details", day))
    failing = raw.withColumn("mem_id", F.raise_error(F.lit("interrupted")).cast("string"))
    with pytest.raises(Exception, match="interrupted"):
        ingest.load_feed(spark, wh, "loan_details", failing, day)
    assert ingest.work_rows(spark, wh, "loan_details", day).count() == raw.count()
    ingest.load_feed(spark, wh, "loan_details", raw.limit(0), day)
    assert ingest.work_rows(spark, wh, "loan_details", day).count() == 0


def test_replace_leaves_other_days_untouched(spark, small_dir):
    land = Landing(spark, small_dir)
    d2 = land.latest_load_date(("loan_details",))
    d1 = land.latest_load_date(("loan_details",), offset=1)
    wh = Warehouse.scratch(spark, "test-days")
    ingest.load_feed(spark, wh, "loan_details", land.raw_day("loan_details", d1), d1)
    ingest.load_feed(spark, wh, "loan_details", land.raw_day("loan_details", d2), d2)
    ingest.load_feed(spark, wh, "loan_details", land.raw_day("loan_details", d2), d2)
    assert read_snapshot(spark, wh.work("loan_details"), d1).count() == land.raw_day("loan_details", d1).count()


def test_snapshot_read_prunes_partitions(spark, small_dir):
    land = Landing(spark, small_dir)
    day = land.latest_load_date(("loan_details",))
    wh = Warehouse.scratch(spark, "test-prune")
    ingest.load_feed(spark, wh, "loan_details", land.raw_day("loan_details", day), day)
    plan = read_snapshot(spark, wh.work("loan_details"), day)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run_date" in plan and "(run_date" in plan


def test_daily_load_twice_gives_same_ledger_and_loads_nothing_more(spark, small_dir):
    land = Landing(spark, small_dir)
    day = ingest.latest_pending_day(land)
    wh = Warehouse.scratch(spark, "test-daily")
    first = ingest.run_daily_load(spark, land, wh, day)
    ledger1 = _bag(first.ledger)
    counts = {
        f: read_snapshot(spark, wh.work(f"{t}"), day).count()
        for f, t in (("loan_details", "loan_details"),)
        if spark.catalog.tableExists(wh.work(t).replace("`", ""))
    }
    second = ingest.run_daily_load(spark, land, wh, day)
    assert _bag(second.ledger) == ledger1
    assert second.completed == []
    for t, n in counts.items():
        assert read_snapshot(spark, wh.work(t), day).count() == n


def test_published_table_is_replaced_on_rerun(spark):
    wh = Warehouse.scratch(spark, "test-publish")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{wh.cooked_db}` LOCATION '{wh.root}/cooked'")
    publish_table(spark.range(3), wh.cooked("t"), wh.cooked_path("t"))
    assert publish_table(spark.range(5), wh.cooked("t"), wh.cooked_path("t")).count() == 5


def test_ledger_commit_swaps_location_without_touching_input(spark, small_dir):
    land = Landing(spark, small_dir)
    wh = Warehouse.scratch(spark, "test-ledger")
    first = ingest.current_ledger(spark, wh, land.ledger())
    n = first.count()
    extra = spark.createDataFrame([(dt.date(2030, 1, 1), "loan_details", "completed")], ingest.LEDGER_SCHEMA)
    second = ingest.commit_ledger(spark, wh, first.unionByName(extra))
    assert second.count() == n + 1
    assert ingest.current_ledger(spark, wh).count() == n + 1


def test_backfill_resumes_without_rescoring(spark, small_dir):
    land = Landing(spark, small_dir)
    wh = Warehouse.scratch(spark, "test-backfill")
    first = scoring.backfill_scores(spark, land, wh, days_per_job=200)
    files = sorted(first.inputFiles())
    again = scoring.backfill_scores(spark, land, wh, days_per_job=200)
    assert sorted(again.inputFiles()) == files
    day = land.latest_load_date()
    one_day = first.where(F.col("score_date") == F.lit(day)).drop("score_date")
    assert _bag(one_day) == _bag(scoring.loan_grades(spark, small_dir, day))


def test_end_to_end_day_publishes_every_table(spark, small_dir):
    land = Landing(spark, small_dir)
    day = ingest.latest_pending_day(land)
    wh = Warehouse.scratch(spark, "test-e2e")
    result = daily.run_day(spark, land, wh, day)
    assert set(result.summaries) == set(daily.SUMMARY_TABLES)
    assert spark.catalog.tableExists(wh.cooked("customers_loan_score").replace("`", ""))
    assert result.scores.columns == list(scoring.sc.GRADED_COLS)


def _land(spark, table, landing, days):
    table.where(F.col("load_date").isin(*days)).repartition("load_date").write.mode("append").partitionBy(
        "load_date"
    ).parquet(landing)


def test_stream_ingest_survives_restart_without_duplicates(spark, small_dir):
    root = f"{shared_dir(spark)}/test-stream-{uuid.uuid4().hex[:8]}"
    paths = StreamPaths(f"{root}/landing", f"{root}/sink", f"{root}/ck", f"{root}/archive")
    table = spark.read.parquet(f"{small_dir}/loan_details.parquet")
    days = sorted(r[0] for r in table.select("load_date").distinct().collect())
    _land(spark, table, paths.landing, days[:10])
    run_feed_ingest(spark, LOANS, paths, max_files_per_trigger=3)
    _land(spark, table, paths.landing, days[10:])
    run_feed_ingest(spark, LOANS, paths, max_files_per_trigger=50)
    out = run_feed_ingest(spark, LOANS, paths, max_files_per_trigger=50)
    expected = Landing(spark, small_dir).work("loan_details").select(*LOANS.clean_columns)
    assert _bag(out) == _bag(expected)


@pytest.mark.parametrize("runs", [1, 3])
def test_stream_ingest_refuses_replaced_files(spark, small_dir, runs):
    """A replaced file is noticed before the first one is archived (one run) and after."""
    root = f"{shared_dir(spark)}/test-reuse-{uuid.uuid4().hex[:8]}"
    paths = StreamPaths(f"{root}/landing", f"{root}/sink", f"{root}/ck", f"{root}/archive")
    table = spark.read.parquet(f"{small_dir}/loan_details.parquet")
    days = sorted(r[0] for r in table.select("load_date").distinct().collect())
    _land(spark, table, paths.landing, days[:2])
    landed = glob.glob(f"{paths.landing}/*/*.parquet")
    content = {path: open(path, "rb").read() for path in landed}
    for _ in range(runs):
        run_feed_ingest(spark, LOANS, paths, max_files_per_trigger=1)
    replaced = sorted(content)[0]
    os.makedirs(os.path.dirname(replaced), exist_ok=True)
    with open(replaced, "wb") as f:
        f.write(content[replaced])
    os.utime(replaced, (2_000_000_000, 2_000_000_000))
    with pytest.raises(ReusedPathError):
        run_feed_ingest(spark, LOANS, paths)


def test_stream_ingest_reads_csv_drops(spark, small_dir):
    root = f"{shared_dir(spark)}/test-csv-stream-{uuid.uuid4().hex[:8]}"
    paths = StreamPaths(f"{root}/landing", f"{root}/sink", f"{root}/ck", f"{root}/archive")
    table = spark.read.parquet(f"{small_dir}/loan_details.parquet")
    days = sorted(r[0] for r in table.select("load_date").distinct().collect())[:12]
    (
        table.where(F.col("load_date").isin(*days))
        .repartition("load_date")
        .write.partitionBy("load_date")
        .option("header", "true")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(paths.landing)
    )
    out = run_feed_ingest(spark, LOANS, paths, fmt="csv", max_files_per_trigger=5)
    expected = (
        Landing(spark, small_dir).work("loan_details").where(F.col("run_date").isin(*days)).select(*LOANS.clean_columns)
    )
    assert _bag(out) == _bag(expected)
