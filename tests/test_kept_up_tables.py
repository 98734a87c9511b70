"""Stored tables that take in each new drop once, and reports over many days, on hand-made rows."""

import datetime as dt
import os

from creditflow.operators import counted_scores, scoring
from creditflow.operators.history import latest_versions
from creditflow.plans import current, scoring as score_jobs
from creditflow.sources.catalog import Warehouse

DAYS = [dt.date(2024, 1, d) for d in (1, 2, 3)]
LOANS = "loan_id string, loan_status string, load_date date"


def _files(wh):
    root = wh.root.removeprefix("file:")
    return sorted(os.path.join(at, f) for at, _, names in os.walk(root) for f in names if not f.startswith("."))


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_merging_drop_by_drop_equals_all_at_once_and_a_rerun_writes_nothing(spark):
    rows = [(f"L{i % 40}", status, DAYS[i // 40]) for i, status in enumerate(["Current"] * 40 + ["Late", None] * 10)]
    rows += [("L1", "Paid", DAYS[2]), ("L1", "Late", DAYS[2]), ("L1", "Late", DAYS[2]), (None, "x", DAYS[2])]
    every = spark.createDataFrame(rows, LOANS)
    wh = Warehouse.scratch(spark, "test-merge")
    for n in (1, 2, 3):
        known = every.where(every["load_date"].isin(DAYS[:n]))
        merged = current.merge_drops(spark, wh, "t", known, "loan_id", buckets=8)
        assert _bag(merged) == _bag(latest_versions(known, "loan_id"))
        files = _files(wh)
        again = current.merge_drops(spark, wh, "t", known, "loan_id", buckets=8)
        assert _bag(again) == _bag(merged) and _files(wh) == files
    # A drop with one loan moves one bucket; the others lie where they did.
    place = lambda: {r["bucket"]: r["file"] for r in spark.sql(f"SELECT DISTINCT bucket, _metadata.file_path AS file FROM {wh.work('t')}").collect()}
    before = place()
    one = spark.createDataFrame([("L1", "Paid", dt.date(2024, 1, 4))], LOANS)
    current.merge_drops(spark, wh, "t", every.unionByName(one), "loan_id", buckets=8)
    assert sum(before[bucket] != file for bucket, file in place().items()) == 1


def test_spans_are_answered_from_stored_summaries(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    rows = [(10.0, 8, day(0)), (20.0, 1, day(5)), (30.0, 1, day(5)), (40.0, 2, day(31))]
    summaries = spark.createDataFrame(rows, "loan_score double, copies long, run_date date")
    got = {r["span_end"]: tuple(r)[1:] for r in counted_scores.rolling_quantiles(summaries).collect()}
    assert got == {day(0): (8, 10, 10, 10), day(5): (10, 10, 10, 20), day(31): (4, 20, 30, 40)}


def test_days_are_summarised_once(spark, small_dir):
    wh = Warehouse.scratch(spark, "test-summaries")
    first = _bag(score_jobs.score_quantiles_over_time(spark, small_dir, wh))
    files = _files(wh)
    assert _bag(score_jobs.score_quantiles_over_time(spark, small_dir, wh)) == first and _files(wh) == files


def test_backtest_counts_only_outcomes_after_the_first_score(spark):
    history = spark.createDataFrame(
        [(m, DAYS[1], score, "A", grade) for m, score, grade in (("later", 9.0, "B"), ("before", 8.0, "B"), ("fine", None, None), ("paid", 7.0, "B"))]
        + [("later", DAYS[2], 1.0, "A", "F")],
        "member_id string, score_date date, loan_score double, loan_final_grade string, documented_grade string",
    )
    loans = spark.createDataFrame(
        [("later", "Current", DAYS[0]), ("later", " charged off", DAYS[2]), ("before", "Charged Off", DAYS[1]), ("fine", None, DAYS[1]),
         ("paid", "Fully Paid", DAYS[0]), ("unknown", "Current", DAYS[0])],
        "mem_id string, loan_status string, load_date date",
    )
    assert _bag(scoring.score_backtest(history, loans)) == sorted(
        [("coded", "A", 2, 1, 0.5, 9.0), ("documented", "B", 1, 1, 1.0, 9.0), ("documented", None, 1, 0, 0.0, None)], key=repr
    )
