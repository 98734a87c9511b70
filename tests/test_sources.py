"""Raw CSV drops, table registration and parameterised SQL, on files the tests write."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from creditflow.feeds import ACCOUNTS, LOANS
from creditflow.operators.cleaning import clean_feed
from creditflow.sources.catalog import Warehouse, query_views, shared_dir, write_and_register
from creditflow.sources.feeds import read_feed
from creditflow.sources.jdbc import read_jdbc_query
from creditflow.sources.landing import Landing

DAY = dt.date(2024, 1, 15)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _scratch(spark, label):
    return tempfile.mkdtemp(prefix=f"{label}-", dir=shared_dir(spark).split(":", 1)[-1])


def test_csv_binds_by_position_and_keeps_text(spark):
    folder = _scratch(spark, "csv")
    path = os.path.join(folder, "account_details.csv")
    # Made-up account rows: renamed header, short row, extra field, empty and 'null' values, bad number.
    with open(path, "w") as f:
        f.write("a,b,c,d,e,f,g,h,i,j,k,l,m,n\n")
        f.write('A1,M1,L1,A,A1,"Manager, Sales",10+ years,RENT,5000.5,Verified,20000,INDIVIDUAL,null,\n')
        f.write("A2,M2,L2,B\n")
        f.write("A3,M3,L3,C,C1,,n/a,null,2.0x,V,,Joint,9000,Verified,EXTRA\n")
    raw = read_feed(spark, path, ACCOUNTS)
    rows = {r["acc_id"]: r for r in raw.collect()}
    assert raw.columns == ACCOUNTS.raw_names
    assert rows["A1"]["emp_title"] == "Manager, Sales" and rows["A1"]["annual_inc_joint"] == "null"
    assert rows["A1"]["annual_inc"] == 5000.5 and rows["A1"]["verification_status_joint"] is None
    assert rows["A2"]["grade"] == "B" and rows["A2"]["sub_grade"] is None
    assert rows["A3"]["emp_title"] is None and rows["A3"]["annual_inc"] is None
    assert rows["A3"]["verification_status_joint"] == "Verified"
    cleaned = {r["account_id"]: r for r in clean_feed(raw, ACCOUNTS, DAY).collect()}
    assert cleaned["A1"]["employee_experience"] == 10 and cleaned["A3"]["employee_experience"] is None


def test_csv_drop_cleans_like_the_landed_table(spark, small_dir):
    land = Landing(spark, small_dir)
    day = land.latest_load_date(("loan_details",))
    folder = _scratch(spark, "drop")
    land.raw_day("loan_details", day).coalesce(1).write.options(
        header="true", nullValue="", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    ).csv(
        os.path.join(folder, "loan_details")
    )
    from_csv = clean_feed(read_feed(spark, os.path.join(folder, "loan_details"), LOANS), LOANS, day)
    from_table = land.work_day("loan_details", day)
    assert _rows(from_csv) == _rows(from_table)


def test_write_and_register_appends_partitions(spark):
    wh = Warehouse.scratch(spark, "test-register")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{wh.work_db}` LOCATION '{wh.root}/work'")
    df = spark.createDataFrame([(1, DAY), (2, DAY + dt.timedelta(days=1))], "x int, run_date date")
    name = wh.work("t")
    write_and_register(df, name, wh.work_path("t"))
    write_and_register(df.where("x = 1"), name, wh.work_path("t"))
    assert spark.table(name).where(F.col("run_date") == F.lit(DAY)).count() == 2


def test_query_views_binds_parameters(spark):
    df = spark.createDataFrame([("A", 1), ("B", 2), ("A", 3)], "g string, v int")
    out = query_views(spark, "SELECT g, sum(v) AS s FROM t WHERE g = :grade GROUP BY g", {"t": df}, {"grade": "A"})
    assert [tuple(r) for r in out.collect()] == [("A", 4)]


def test_landing_listing_feeds_the_arrival_audit(spark):
    from creditflow.operators.ledger import arrivals
    from creditflow.sources.landing import list_landing_files

    root = _scratch(spark, "landing")
    for rel in ("2024-01-05/b0/loan_details.csv", "2024-01-05/b1/LOAN_PAYMENT.Csv", "2024-01-05/b2/notes.txt"):
        os.makedirs(os.path.join(root, os.path.dirname(rel)), exist_ok=True)
        with open(os.path.join(root, rel), "w") as f:
            f.write("x\n")
        os.utime(os.path.join(root, rel), (1704420000, 1704420000))  # 2024-01-05 02:00 UTC
    listing = list_landing_files(spark, root)
    assert listing.count() == 3
    got = sorted((r["feed"], r["run_date"]) for r in arrivals(listing).collect())
    assert got == [("LOAN_PAYMENT", DAY.replace(day=5)), ("loan_details", DAY.replace(day=5))]


def test_a_database_read_takes_a_query_or_a_table(spark):
    for query, options in (("SELECT 1", {"dbtable": "t"}), (None, {})):
        with pytest.raises(ValueError, match="either"):
            read_jdbc_query(spark, "jdbc:none", query, options)
