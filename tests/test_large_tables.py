"""What keeps jobs on large tables small: rows are moved and stored no more often than needed."""

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from creditflow.functions import columns
from creditflow.operators import outlook
from creditflow.plans import backlog
from creditflow.plans.backlog import landing_backlog_load, rescue_unreadable_values
from creditflow.plans.ingest import load_all_drops
from creditflow.plans.privacy import without_members
from creditflow.sources import catalog
from creditflow.sources.catalog import Warehouse, shared_dir
from creditflow.sources.feeds import read_text_drops
from creditflow.sources.landing import Landing


def _landed(spark, day="2024-01-02"):
    """A customer drop made up for the test, with an age that is no number."""
    folder = f"{shared_dir(spark)}/test-landing-{os.urandom(4).hex()}"
    os.makedirs(f"{folder.removeprefix('file:')}/{day}")
    with open(f"{folder.removeprefix('file:')}/{day}/loan_customer_data.csv", "w") as file:
        file.write("cust_id,mem_id,fst_name,lst_name,prm_status,age,state,country\nc1,m1,A,B,true,30,S,C\nc2,m2,A,B,true,31 years,S,C\n")
    return folder


def test_backlog_stores_no_second_copy_of_the_drops(spark):
    wh = Warehouse.scratch(spark, "test-backlog")
    # The surrogate key holds the age, so the row without one has none.
    (row,) = landing_backlog_load(spark, _landed(spark), wh).collect()
    assert (row["status"], row["rows_loaded"], row["distinct_keys"]) == ("completed", 2, 1)
    assert "staging" not in os.listdir(wh.root.removeprefix("file:"))


def test_rescued_fields_come_straight_from_the_drops(spark):
    wh = Warehouse.scratch(spark, "test-rescue")
    assert [r["rescued"] for r in rescue_unreadable_values(spark, _landed(spark), wh).collect()] == [1]
    assert "staging" not in os.listdir(wh.root.removeprefix("file:"))


def test_only_drops_with_unfit_fields_are_read_again(spark, monkeypatch):
    """A sound day beside one with an age that is no number, one with a surplus field and one without rows; all made up for the test."""
    folder, wh, read = _landed(spark), Warehouse.scratch(spark, "test-again"), []
    names = "cust_id,mem_id,fst_name,lst_name,prm_status,age,state,country\n"
    for day, rows in (("2024-01-03", "c1,m1,A,B,true,30,S,C\n,,,,,,,\n"), ("2024-01-04", "c1,m1,A,B,true,30,S,C,x\n"), ("2024-01-05", "")):
        os.makedirs(f"{folder.removeprefix('file:')}/{day}")
        with open(f"{folder.removeprefix('file:')}/{day}/loan_customer_data.csv", "w") as file:
            file.write(names + rows)

    def noted(session, paths, *args, **extra):
        read.append(sorted(p.split("/")[-2] for p in paths))
        return read_text_drops(session, paths, *args, **extra)

    monkeypatch.setattr(backlog, "read_text_drops", noted)
    rescued = rescue_unreadable_values(spark, folder, wh).collect()
    assert sorted((str(r["run_date"]), r["column_name"], r["rescued"]) for r in rescued) == [("2024-01-02", "age", 1), ("2024-01-04", "_extra", 1)]
    assert read == [["2024-01-02", "2024-01-03", "2024-01-04", "2024-01-05"], ["2024-01-02", "2024-01-04"]]
    assert spark.table(wh.work("customer_details")).count() == 5


def test_partitions_are_switched_without_reading_their_rows(spark):
    wh = Warehouse.scratch(spark, "test-switch")
    table, path = wh.work("numbers"), f"{wh.root}/work/numbers-load"
    rows = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "n int, bucket int")
    catalog.create_database(spark, wh.work_db, f"{wh.root}/work")
    catalog.create_external_table(spark, table, rows.schema, wh.work_path("numbers"), ("bucket",))
    written = catalog.write_partitions(rows, path, "bucket")
    spark.sparkContext.setJobGroup(path, "switch")
    catalog.switch_partitions(spark, table, written, path, "bucket", [1, 2])
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # One job writes the folder for values without rows.
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(path)) == 1
    assert sorted(r["n"] for r in spark.table(table).collect()) == [1, 2]
    assert catalog.stored_values(spark, table, "bucket") == {"1", "2"}


def test_members_are_removed_in_one_shuffle_of_the_rows(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    rows = [(m, d, i) for d in days for i, m in enumerate(("a", "a", "b", None, None, "A"))]
    table = spark.createDataFrame(rows, "member_id string, run_date date, n int")
    left = without_members(table, spark.createDataFrame([("a",), ("c",)], "member_id string"))
    assert sorted(left.collect(), key=repr) == sorted((r for r in table.collect() if r["member_id"] != "a"), key=repr)


def test_tables_with_more_rows_are_compared_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(columns, "TASK_ROWS", 10)
    rows = spark.range(1000).selectExpr("id % 500 AS id", "id AS load_date")
    distinct = columns.distinct_rows_ignoring(rows, cluster_by=("id",))
    assert distinct.count() == 500 and distinct.rdd.getNumPartitions() > 100


def test_one_large_drop_is_written_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(catalog, "SORTED_ROWS", 50)
    folder = f"{shared_dir(spark)}/test-drops-{os.urandom(4).hex()}"
    day = "IF(id < 990, DATE '2024-01-01', DATE '2024-01-02') AS load_date"
    values = "'c' AS cust_id, 'm' AS mem_id, 'A' AS fst_name, 'B' AS lst_name, 'TRUE' AS prm_status, 30 AS age, 'S' AS state, 'C' AS country"
    spark.range(1000).coalesce(1).selectExpr(*values.split(", "), day).write.parquet(f"{folder}/loan_customer_data.parquet")
    table = load_all_drops(spark, Landing(spark, folder), Warehouse.scratch(spark, "test-drops"), "loan_customer_data")
    files = spark.table(table).groupBy("run_date", F.input_file_name()).count().collect()
    assert sum(f["count"] for f in files) == 1000 and max(f["count"] for f in files) <= 100
    assert sum(f["count"] for f in files if f["run_date"] == dt.date(2024, 1, 2)) == 10


def test_few_loans_have_their_exact_loss_at_risk():
    rng = np.random.default_rng(5)
    for n in (0, 1, 2, 7, 12):
        rate, loss = rng.choice([0.02, 0.1, 0.4, 1.0], n), rng.integers(0, 500, n).astype(float)
        totals, chances = outlook._sums(rate, loss)
        expected = totals[np.searchsorted(np.cumsum(chances), 0.95 - 1e-12)]
        assert np.isclose(outlook._exact_quantile(rate, loss), expected, atol=1e-9)
