"""Watermarked weekly payment windows on drop files the test writes."""

import datetime as dt
import os
import tempfile

from creditflow.feeds import PAYMENTS
from creditflow.sources.catalog import shared_dir
from creditflow.streaming.jobs import run_late_payment_windows

EPOCH = dt.date(1970, 1, 1)


def _week(d):
    start = EPOCH + dt.timedelta(days=((d - EPOCH).days // 7) * 7)
    return start, start + dt.timedelta(days=7)


def _drop(spark, landing, load_date, pay_dates, tick):
    # Made-up payment rows: only the last payment date matters here.
    rows = [(f"L{load_date}{i}", "M", "T", 100.0, 10.0, 5.0, 5.0, d, None, "Card", load_date) for i, d in enumerate(pay_dates)]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PAYMENTS.raw_schema.fields) + ", load_date date"
    df = spark.createDataFrame(rows, schema)
    out = os.path.join(landing, f"load_date={load_date}")
    df.drop("load_date").coalesce(1).write.parquet(out)
    for f in os.listdir(out):
        os.utime(os.path.join(out, f), (1_700_000_000 + tick, 1_700_000_000 + tick))


def test_closed_weeks_are_exact_and_late_rows_are_dropped(spark):
    root = tempfile.mkdtemp(prefix="windows-", dir=shared_dir(spark).split(":", 1)[-1])
    landing = os.path.join(root, "landing")
    start = dt.date(2024, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(30)]
    # Each drop carries the payments of its own day and the day before: never late.
    for i, d in enumerate(days[1:], start=1):
        _drop(spark, landing, d, [d, days[i - 1]], i)
    first = run_late_payment_windows(spark, landing, f"{root}/sink", f"{root}/ck", watermark="14 days")
    watermark = max(days) - dt.timedelta(days=14)
    expected = {}
    for i, d in enumerate(days[1:], start=1):
        for p in (d, days[i - 1]):
            expected[_week(p)] = expected.get(_week(p), 0) + 1
    closed = {w: n for w, n in expected.items() if w[1] <= watermark}
    got = {(r["week_start"], r["week_end"]): r["payments"] for r in first.collect()}
    assert got == closed
    # A drop far behind the watermark changes nothing already emitted or pending.
    _drop(spark, landing, max(days) + dt.timedelta(days=1), [start, start + dt.timedelta(days=2)], 100)
    again = run_late_payment_windows(spark, landing, f"{root}/sink", f"{root}/ck", watermark="14 days")
    got_again = {(r["week_start"], r["week_end"]): r["payments"] for r in again.collect()}
    assert {w: n for w, n in got_again.items() if w in closed} == closed
