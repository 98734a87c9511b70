"""Ledger bookkeeping and current-state / history tables on rows built in the test."""

import datetime as dt

from creditflow.operators import history, ledger

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
LISTING = "path string, modification_time timestamp_ntz, length bigint"
LEDGER = "run_date date, notebook_name string, status string"


def _listing(spark):
    rows = [
        ("/in/2024-01-01/b0/loan_details.csv", dt.datetime(2024, 1, 1, 5), 10),
        ("/in/2024-01-01/b1/account_details.CSV", dt.datetime(2024, 1, 1, 6), 10),
        ("/in/2024-01-01/b2/LOAN_PAYMENT.Csv", dt.datetime(2024, 1, 1, 7), 10),
        ("/in/2024-01-01/b3/loan_defaulters.csv.tmp", dt.datetime(2024, 1, 1, 8), 10),
        ("/in/2024-01-01/b4/_SUCCESS", dt.datetime(2024, 1, 1, 8), 0),
        ("/in/2024-01-01/b5/loan_investors.csv", dt.datetime(2024, 1, 3, 8), 0),
    ]
    return spark.createDataFrame(rows, LISTING)


def _ledger(spark):
    rows = [(D1, "loan_details", "completed"), (D1, "account_details", "failed"),
            (D1, "account_details", "failed"), (D2, "loan_details", "completed")]
    return spark.createDataFrame(rows, LEDGER)


def test_feed_status_keeps_repeats_and_unrun_pairs(spark):
    got = sorted((r[1], r[2] or "") for r in ledger.feed_status(_listing(spark), _ledger(spark)).collect())
    assert got == [("LOAN_PAYMENT", ""), ("account_details", "failed"), ("account_details", "failed"),
                   ("loan_details", "completed"), ("loan_investors", "")]


def test_pending_feeds_treat_failed_as_pending(spark):
    got = sorted(tuple(r) for r in ledger.pending_feeds(_listing(spark), _ledger(spark)).collect())
    assert got == [(D1, "LOAN_PAYMENT"), (D1, "account_details"), (D3, "loan_investors")]


def test_upsert_is_idempotent(spark):
    led = _ledger(spark)
    updates = ledger.completion_updates(ledger.pending_feeds(_listing(spark), led))
    once = ledger.upsert_ledger(led, updates)
    twice = ledger.upsert_ledger(once, updates)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert (D1, "account_details", "completed") in [tuple(r) for r in once.collect()]
    assert len([r for r in once.collect() if r[1] == "account_details"]) == 1


def test_arrival_audit_reasons(spark):
    got = {r["path"].split("/")[-1]: (r["verdict"], r["late"]) for r in ledger.feed_arrival_audit(_listing(spark)).collect()}
    assert got == {
        "loan_details.csv": ("accepted", False),
        "account_details.CSV": ("accepted", False),
        "LOAN_PAYMENT.Csv": ("unknown_feed", False),
        "loan_defaulters.csv.tmp": ("not_csv", False),
        "_SUCCESS": ("not_csv", False),
        "loan_investors.csv": ("empty", True),
    }


ROWS = "loan_id string, loan_status string, load_date date"


def test_upsert_drop_by_drop_equals_all_at_once(spark):
    drops = [
        [("L1", "Current", D1), ("L2", "Current", D1), ("L2", "Current", D1)],
        [("L1", "Late (16-30 days)", D2), ("L1", "Current", D2), (None, "x", D2)],
        [("L2", "Fully Paid", D3)],
    ]
    frames = [spark.createDataFrame(d, ROWS) for d in drops]
    current = frames[0].limit(0)
    for f in frames:
        current = history.merge_drop(current, f, "loan_id")
    again = history.merge_drop(current, frames[2], "loan_id")
    everything = frames[0].unionByName(frames[1]).unionByName(frames[2])
    at_once = history.latest_versions(everything, "loan_id")
    key = sorted(map(tuple, at_once.collect()))
    assert sorted(map(tuple, current.collect())) == key == sorted(map(tuple, again.collect()))
    assert key == [("L1", "Current", D2), ("L1", "Late (16-30 days)", D2), ("L2", "Fully Paid", D3)]


def test_type2_history_periods(spark):
    rows = [("L1", "Current", D1), ("L1", None, D2), ("L1", "Current", D3), ("L2", None, D1), ("L2", None, D2)]
    out = history.loan_status_history(spark.createDataFrame(rows, ROWS)).collect()
    got = sorted((tuple(r) for r in out), key=lambda r: (r[0], r[2]))
    assert got == [
        ("L1", "Current", D1, D2, False),
        ("L1", None, D2, D3, False),
        ("L1", "Current", D3, None, True),
        ("L2", None, D1, None, True),
    ]


def test_latest_payment_snapshot_ignores_older_resend(spark):
    schema = "loan_id string, last_pymnt_d date, load_date date"
    rows = [("L1", D2, D2), ("L1", D1, D3), ("L2", None, D1), ("L2", None, D2), ("L2", None, D2)]
    out = history.payment_latest_snapshot(spark.createDataFrame(rows, schema)).collect()
    got = sorted((tuple(r) for r in out), key=lambda r: r[0])
    assert got == [("L1", D2, D2), ("L2", None, D2)]
