"""Feed files as they arrive: one dialect for every loader, nothing lost, failures beside results."""

import datetime as dt
import glob
import os

import pytest

from creditflow import jobs
from creditflow.feeds import CUSTOMERS, LOANS
from creditflow.plans import backlog, daily, privacy
from creditflow.plans.ingest import run_daily_load, work_rows
from creditflow.sources.catalog import Warehouse
from creditflow.sources.landing import FileLanding
from creditflow.streaming.ingest import StreamPaths, run_feed_ingest

DAY = dt.date(2024, 1, 5)
AT = 1704420000  # 02:00 UTC on that day

#: Made-up loans: doubled quotes, a comma and a line break in a title, outer spaces, a short row.
LOAN_ROWS = (
    ",".join(LOANS.raw_names) + "\n"
    'L1,M1,A1,1000,900,36 months,13.5%,10.5,2024-01-01,Current,car,"a ""b"", c\nsecond line",Cash\n'
    "L2, M2,A2,5000,900, 60 months,7%,x12,01/02/2024,null,car,,Cash,one,\"two \"\"2\"\"\"\n"
    "L3,M3\n"
    ',M4,A4,1,1,36 months,7%,1,2024-01-01,Current,car,,Cash,x\n'
)


def _put(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)
    os.utime(path, (AT, AT))


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def landing(tmp_path):
    _put(str(tmp_path / "landing" / str(DAY) / "loan_details.csv"), LOAN_ROWS)
    return str(tmp_path / "landing")


def test_backlog_stream_and_daily_load_give_equal_rows(spark, landing, tmp_path):
    whole, by_day = Warehouse.scratch(spark, "test-backlog"), Warehouse.scratch(spark, "test-day")
    assert not backlog.load_backlog(spark, landing, whole).errors
    assert run_daily_load(spark, FileLanding(spark, landing), by_day, DAY).completed == ["loan_details"]
    _put(str(tmp_path / "drops" / f"load_date={DAY}" / "loan_details.csv"), LOAN_ROWS)
    paths = StreamPaths(*(str(tmp_path / p) for p in ("drops", "sink", "progress", "archive")))
    rows = _bag(work_rows(spark, whole, "loan_details", DAY))
    assert rows == _bag(work_rows(spark, by_day, "loan_details", DAY)) == _bag(run_feed_ingest(spark, LOANS, paths, fmt="csv"))
    loans = {r["loan_id"]: r for r in work_rows(spark, whole, "loan_details", DAY).collect()}
    assert loans["L1"]["title"] == 'a "b", c\nsecond line' and loans["L2"]["member_id"] == " M2"
    assert loans["L2"]["installment"] is None and loans["L2"]["issue_date"] is None and loans["L3"]["purpose"] is None


def test_a_stream_job_takes_only_new_drops(spark, tmp_path):
    wh, folder = Warehouse.scratch(spark, "test-follow"), tmp_path / "drops"
    for n, day in enumerate(("2024-01-05", "2024-01-06"), start=1):
        _put(str(folder / f"load_date={day}" / "loan_details.csv"), LOAN_ROWS)
        assert jobs.JOBS["follow_loan_drops"](spark, str(folder), warehouse=wh).count() == 4 * n


def test_fields_that_do_not_fit_are_kept_and_counted(spark, landing):
    wh = Warehouse.scratch(spark, "test-rescue")
    counts = backlog.rescue_unreadable_values(spark, landing, wh).collect()
    assert {(r["feed"], r["run_date"], r["column_name"]): r["rescued"] for r in counts} == {
        ("loan_details", DAY, "installment"): 1,
        ("loan_details", DAY, "issue_date"): 1,
        ("loan_details", DAY, "_extra"): 3,
    }
    fields = spark.table(backlog.rescue_table(wh, "loan_details"))
    assert sorted(r["value"] for r in fields.collect()) == ["01/02/2024", "one", 'two "2"', "x", "x12"]
    assert all("L2" in r["record"] for r in fields.where("loan_key IS NOT NULL").collect())
    assert fields.where("loan_key IS NOT NULL").join(work_rows(spark, wh, "loan_details", DAY), "loan_key").count() == 4
    privacy.erase_members(spark, wh, spark.createDataFrame([(" M2",)], "member_id string"))
    assert [r["member_id"] for r in spark.table(backlog.rescue_table(wh, "loan_details")).collect()] == ["M4"]


def test_loaded_files_are_archived_as_they_were(spark, landing):
    header_only = ",".join(CUSTOMERS.raw_names) + "\n"
    _put(f"{landing}/{DAY}/loan_customer_data.csv", header_only)
    wh = Warehouse.scratch(spark, "test-archive")
    backlog.load_backlog(spark, landing, wh)
    for feed, text in (("loan_details", LOAN_ROWS), ("loan_customer_data", header_only)):
        lines = spark.read.parquet(*glob.glob(f"{wh.root.removeprefix('file:')}/archive/{feed}/*")).orderBy("block", "number")
        assert "".join(r["line"] + "\n" for r in lines.collect()) == text


def test_a_day_with_an_unknown_file_gives_scores_and_the_failure(spark, landing):
    _put(f"{landing}/{DAY}/loan_notes.csv", "note\nmade up\n")
    wh = Warehouse.scratch(spark, "test-failure")
    with pytest.warns(daily.FeedsFailed, match="loan_notes"):
        result = daily.run_day(spark, FileLanding(spark, landing), wh, DAY)
    assert result.load.failed == ["loan_notes"] and result.load.completed == ["loan_details"]
    assert result.scores.count() == 0
    assert not glob.glob(f"{wh.root.removeprefix('file:')}/signals/*")
    os.utime(f"{landing}/{DAY}/loan_notes.csv", (AT + 86400, AT + 86400))
    assert daily.daily_run(spark, landing, warehouse=Warehouse.scratch(spark, "test-latest")).count() == 0
