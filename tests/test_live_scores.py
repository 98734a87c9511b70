"""Scores kept up from streamed drops equal scoring everything anew, however the drops are divided."""

import os

from pyspark.sql import functions as F

from creditflow.feeds import SCORED_FEEDS
from creditflow.plans.scoring import member_score_history
from creditflow.sources.catalog import Warehouse, shared_dir
from creditflow.sources.landing import Landing
from creditflow.streaming.live_scores import LiveScores, _newest, feed_records, run_live_scores


def _bag(df):
    return sorted(map(tuple, df.select("member_id", "last_scored", "loan_score", "loan_final_grade", "documented_grade").collect()), key=repr)


def _expected(spark, folder):
    history = member_score_history(spark, folder).withColumnRenamed("score_date", "last_scored")
    latest = history.groupBy("member_id").agg(F.max("last_scored").alias("last_scored"))
    return _bag(history.join(latest, ["member_id", "last_scored"]))


def _files(live):
    root = live.wh.root.removeprefix("file:")
    return {f for at, _, names in os.walk(root) for f in names if "staging" not in at and not f.startswith(".")}


def test_streamed_scores_equal_scoring_all_rows_anew(spark, odd_dir):
    """Feeds arrive at different times, late days first; the second run goes on from the first."""
    folder = f"{shared_dir(spark)}/test-drops-{os.urandom(4).hex()}"
    feeds = {f: Landing(spark, odd_dir).raw(f) for f in SCORED_FEEDS}
    live = LiveScores(spark, Warehouse.scratch(spark, "test-live"), buckets=4)

    def land(feed, part):
        rows = feeds[feed].withColumn("late", F.dayofmonth("load_date") > 15).where(F.col("late") == part).drop("late")
        rows.coalesce(1).write.mode("append").partitionBy("load_date").parquet(f"{folder}/{feed}")

    for feed in SCORED_FEEDS:
        land(feed, True)
    land("loan_details", False)
    first = _bag(run_live_scores(spark, folder, live, f"{folder}-progress"))
    for feed in SCORED_FEEDS:
        if feed != "loan_details":
            land(feed, False)
    second = _bag(run_live_scores(spark, folder, live, f"{folder}-progress"))
    assert second == _expected(spark, odd_dir) and first != second

    files = _files(live)
    live.take_in(feed_records(feeds["loan_payment"], "loan_payment"))
    assert _bag(live.table()) == second and _files(live) == files


def test_records_are_shuffled_once_to_find_the_newest(spark):
    """The whole rows are the largest part of what the job moves."""
    rows = [(1, "m", "loans", ["a"], day, digest) for day, digest in ((1, "x"), (2, "y"), (2, "y"), (2, "z"))]
    records = spark.createDataFrame(rows, "bucket int, mem_id string, feed string, record array<string>, load_date int, digest string")
    newest = _newest(records)
    assert sorted(r["digest"] for r in newest.collect()) == ["y", "z"]
    assert newest._jdf.queryExecution().sparkPlan().toString().count("Exchange") <= 1
    assert newest._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 0


def test_rows_of_a_feed_lie_together(spark):
    """Scoring reads the stored records feed by feed and skips the others'."""
    rows = [(1, m, feed, [r], 1, f"{m}{feed}{r}") for m in ("a", "b", None) for feed in ("loans", "payments") for r in ("x", None)]
    records = spark.createDataFrame(rows, "bucket int, mem_id string, feed string, record array<string>, load_date int, digest string")
    feeds = [r["feed"] for r in _newest(records).collect()]
    assert feeds == ["loans"] * 6 + ["payments"] * 6
