"""Quantiles, member history, erasure and the CSV backlog."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditflow.feeds import LOANS
from creditflow.functions.quantiles import exact_quantiles
from creditflow.operators.history import known_rows
from creditflow.plans import scoring
from creditflow.plans.backlog import load_backlog
from creditflow.plans.ingest import load_cleaned, work_rows
from creditflow.plans.privacy import erase_members
from creditflow.sources.catalog import Warehouse, create_database, publish_table, shared_dir
from creditflow.sources.landing import Landing
from tests.helpers import assert_same_bag, duck


def test_quantiles_are_exact_with_ties_and_missing_groups(spark):
    rng = np.random.default_rng(3)
    values = {"a": rng.normal(size=501).tolist(), None: [5.0] * 40 + [7.0], "one": [2.0]}
    rows = [(g, v) for g, vs in values.items() for v in vs] + [("a", None), ("only nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["q1"], r["q3"]) for r in exact_quantiles(df, ["g"], "v", {"q1": 0.25, "q3": 0.75}).collect()}
    assert got.keys() == values.keys()
    for g, vs in values.items():
        assert got[g] == pytest.approx(tuple(np.quantile(vs, [0.25, 0.75])))


KNOWN_ACCOUNTS_SQL = """WITH f AS (SELECT DISTINCT * FROM account_details WHERE mem_id IS NOT NULL),
news AS (SELECT DISTINCT mem_id, load_date AS day FROM loan_details WHERE mem_id IS NOT NULL)
SELECT f.* EXCLUDE (load_date), day AS load_date FROM f JOIN news ON f.mem_id = news.mem_id AND load_date <= day
QUALIFY f.load_date = max(f.load_date) OVER (PARTITION BY f.mem_id, day, acc_id, loan_id)"""


def test_known_rows_are_the_newest_of_each_record(spark, odd_dir):
    land = Landing(spark, odd_dir)
    news = land.raw("loan_details").select("mem_id", "load_date").where("mem_id IS NOT NULL").distinct()
    got = known_rows(land.raw("account_details"), news, "mem_id", ("acc_id", "loan_id"))
    assert_same_bag(got, duck(odd_dir).sql(KNOWN_ACCOUNTS_SQL))


def test_history_of_members_seen_on_one_day_equals_that_days_scores(spark, odd_dir):
    """Without earlier rows, a member's mean is that of the day's own score rows."""
    land = Landing(spark, odd_dir)
    history = {(r["member_id"], r["score_date"]): r for r in scoring.member_score_history(spark, odd_dir).collect()}
    seen = None
    for feed in scoring.SCORED_FEEDS:
        rows = land.raw(feed).select("mem_id", "load_date")
        seen = rows if seen is None else seen.unionByName(rows)
    once = seen.groupBy("mem_id").agg(F.countDistinct("load_date").alias("n"), F.max("load_date").alias("day")).where("n = 1")
    day = once.where("mem_id IS NOT NULL").groupBy("day").count().orderBy(F.desc("count"), "day").first()["day"]
    members = {r["mem_id"] for r in once.where(F.col("day") == F.lit(day)).collect()}
    raw = {f: land.raw_day(f, day).dropDuplicates() for f in scoring.SCORED_FEEDS}
    clean = [scoring.clean_feed(raw[f], scoring.FEEDS[f], day) for f in scoring.SCORED_FEEDS]
    scores = {}
    for r in scoring.sc.loan_scores(scoring.sc.Snapshot(*clean)).collect():
        if r["member_id"] in members:
            scores.setdefault(r["member_id"], []).append(r["loan_score"])
    assert scores
    for member, values in scores.items():
        known = [v for v in values if v is not None]
        expected = pytest.approx(np.mean(known), abs=1e-4) if known else None
        assert history.pop((member, day))["loan_score"] == expected
    assert not [key for key in history if key[0] in members]


def test_erased_members_are_gone_and_a_second_run_removes_nothing(spark, small_dir):
    land = Landing(spark, small_dir)
    first, second, last = sorted(r[0] for r in land.load_dates(("loan_details",)).collect())[:3]
    wh = Warehouse.scratch(spark, "test-erase")
    load_cleaned(spark, wh, "loan_details", land.work("loan_details"), [first, second, last])
    all_of_first = land.work_day("loan_details", first).select("member_id").where("member_id IS NOT NULL").distinct()
    create_database(spark, wh.cooked_db, f"{wh.root}/cooked")
    publish_table(all_of_first, wh.cooked("customers_loan_score"), wh.cooked_path("customers_loan_score"))
    before = work_rows(spark, wh, "loan_details", first).count()
    report = {r["run_date"]: r for r in erase_members(spark, wh, all_of_first).collect()}
    kept = work_rows(spark, wh, "loan_details", first)
    assert kept.where("member_id IS NOT NULL").count() == 0
    assert report[first]["rows_before"] == before and report[first]["rows_removed"] == before - kept.count()
    assert work_rows(spark, wh, "loan_details", last).count() == report[last]["rows_before"] - report[last]["rows_removed"]
    assert spark.table(wh.cooked("customers_loan_score")).count() == 0
    assert erase_members(spark, wh, all_of_first).agg(F.sum("rows_removed")).first()[0] in (0, None)


def test_backlog_loads_each_csv_file_once_and_goes_on_after_failures(spark):
    """The landed rows are made up for the test."""
    folder = f"{shared_dir(spark)}/test-landing-{os.urandom(4).hex()}"
    header = ",".join(LOANS.raw_names)
    row = 'L1, M1,A1,1000,900.5,36 months,13.5%,10.5,2024-01-01,"a ""b"", c","line\nbreak",null,'

    def land(day, name, *rows):
        os.makedirs(f"{folder}/{day}", exist_ok=True)
        with open(f"{folder}/{day}/{name}.csv", "w") as f:
            f.write("\n".join([header, *rows]) + "\n")

    land("2024-01-01", "loan_details", row, row.replace("1000", "many"))
    land("2024-01-02", "loan_notes", row)
    wh = Warehouse.scratch(spark, "test-backlog")
    first = load_backlog(spark, folder, wh)
    day = dt.date(2024, 1, 1)
    expected = {(day, "loan_details", "completed", 2, 1), (dt.date(2024, 1, 2), "loan_notes", "failed", 0, 0)}
    assert set(map(tuple, first.files.collect())) == expected
    assert first.errors == {"2024-01-02/loan_notes.csv": "unknown feed"}
    loaded = {r["loan_amount"]: r for r in work_rows(spark, wh, "loan_details", day).collect()}
    assert loaded.keys() == {1000.0, None}
    r = loaded[1000.0]
    assert (r["member_id"], r["loan_status"], r["purpose"]) == (" M1", 'a "b", c', "line\nbreak")
    assert r["title"] is None and r["disbursement_method"] is None and loaded[None]["loan_key"] is None

    files = spark.table(wh.work("loan_details")).inputFiles()
    land("2024-01-02", "loan_details", row)
    again = load_backlog(spark, folder, wh)
    assert set(map(tuple, again.files.collect())) == expected | {(dt.date(2024, 1, 2), "loan_details", "completed", 1, 1)}
    assert set(files) < set(spark.table(wh.work("loan_details")).inputFiles())
