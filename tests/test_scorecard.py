"""Worked scoring cases and join shapes on rows built in the test.

Each case is one member with one row per table, an instalment of 100 and both
funded amounts 10,000.
"""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from creditflow.functions import scorecard as sc
from creditflow.operators import scoring

PAY = "member_id string, last_payment_amount float, installment float, total_payment_recorded float, funded_amount_investor double"
CUS = "member_id string, state string, country string, first_name string, last_name string"
DEF = "member_id string, defaulters_2yrs int, public_records int, public_records_bankruptcies int, enquiries_6mnths int, hardship_flag string"
LOAN = "member_id string, loan_status string, funded_amount double"
ACC = "member_id string, home_ownership string, total_high_credit_limit float, grade string, sub_grade string"

# (id, last, total, counts, hardship, status, home, limit, grade, sub, points, score, coded, documented)
CASES = [
    ("G1", 200, 6000, (0, 0, 0, 0), "N", "Fully Paid", "OWN", 200000, "A", "A1",
     (800, 650, 800, 800, 800, 800, 650, 800, 800, 800, 800), "3142.5", "A", "A"),
    ("G2", 100, 1000, (1, 0, 0, 3), "N", "Current", "RENT", 40000, "B", "B3",
     (500, 500, 250, 800, 800, 100, 650, 500, 500, 500, 390), "2031.5", "A", "B"),
    ("G3", 100, 1000, (1, 1, 0, 1), "N", "Current", "MORTGAGE", 60000, "D", "D5",
     (500, 500, 250, 250, 800, 250, 650, 500, 250, 650, 50), "1697.5", "A", "C"),
    ("G4", 50, 5000, (2, 2, 2, 2), "N", "In Grace Period", "MORTGAGE", 20000, "C", "C2",
     (250, 650, 250, 250, 250, 250, 650, 250, 250, 250, 400), "1325", "A", "D"),
    ("G5", 50, 1000, (1, 1, 3, 3), "Y", "Late (16-30 days)", "RENT", 16000, "E", "E5",
     (250, 500, 250, 250, 100, 100, 250, 100, 500, 100, 20), "829.5", "A", "E"),
    ("G6", 49, 1, (3, 5, 5, 5), None, "Late (31-120 days)", None, 16000, "E", "E1",
     (100, 500, 100, 100, 100, 100, 250, 100, 100, 100, 100), "552.5", "B", "F"),
    ("G7", 150, None, (None, None, None, None), "Y", "Charged Off", "ANY", 10000, "F", "G2",
     (650, 0, 0, 100, 0, 0, 250, 0, 100, 0, 0), "322.5", "C", "F"),
    ("G8", None, 0, (6, 6, 6, 6), "Y", "Charged Off", "ANY", 10000, "G", "G5",
     (0, 0, 0, 100, 0, 0, 250, 0, 100, 0, 0), "192.5", "D", "F"),
    ("G9", 200, 6000, (0, 0, 0, 0), "N", "Default", "OWN", 200000, "A", "A1",
     (800, 650, 800, 800, 800, 800, 650, None, 800, 800, 800), None, None, None),
]

POINT_COLS = scoring.PAYMENT_POINT_COLS + scoring.DEFAULT_POINT_COLS + scoring.FINANCIAL_POINT_COLS


def f(v):
    return None if v is None else float(v)


def snapshot(spark, cases):
    pay = [(c[0], f(c[1]), 100.0, f(c[2]), 10000.0) for c in cases]
    cus = [(c[0], "S", "K", "First", "Last") for c in cases]
    dfl = [(c[0], *c[3], c[4]) for c in cases]
    loans = [(c[0], c[5], 10000.0) for c in cases]
    acc = [(c[0], c[6], f(c[7]), c[8], c[9]) for c in cases]
    return scoring.Snapshot(
        payments=spark.createDataFrame(pay, PAY),
        customers=spark.createDataFrame(cus, CUS),
        defaulters=spark.createDataFrame(dfl, DEF),
        loans=spark.createDataFrame(loans, LOAN),
        accounts=spark.createDataFrame(acc, ACC),
    )


@pytest.fixture(scope="module")
def worked(spark):
    return snapshot(spark, CASES)


def test_rule_points_of_worked_cases(worked):
    rows = {r["member_id"]: r for r in scoring.financial_points(worked).collect()}
    for case in CASES:
        got = tuple(None if rows[case[0]][c] is None else int(rows[case[0]][c]) for c in POINT_COLS)
        assert got == case[10], case[0]


def test_scores_and_both_gradings(worked):
    coded = {r["member_id"]: r for r in scoring.loan_grade(worked).collect()}
    documented = {r["member_id"]: r for r in scoring.loan_grade_documented(worked).collect()}
    for case in CASES:
        expected = None if case[11] is None else float(Decimal(case[11]))
        assert coded[case[0]]["loan_score"] == expected, case[0]
        assert coded[case[0]]["loan_final_grade"] == case[12], case[0]
        assert documented[case[0]]["loan_final_grade"] == case[13], case[0]


def test_components_are_exact_decimals(worked):
    row = scoring.score_components(worked).where(F.col("member_id") == "G2").first()
    assert (row["payment_history_pts"], row["defaulters_history_pts"], row["financial_health_pts"]) == (
        200.0,
        1170.0,
        661.5,
    )


def test_non_null_scores_lie_in_range(worked):
    for r in scoring.loan_scores(worked).where(F.col("loan_score").isNotNull()).collect():
        assert 192.5 <= r["loan_score"] <= 3142.5


def _base():
    return ("M", 200, 6000, (0, 0, 0, 0), "N", "Fully Paid", "OWN", 200000, "A", "A1")


def test_defaulter_without_payment_keeps_null_identity(spark):
    snap = snapshot(spark, [_base()])
    snap = scoring.Snapshot(
        payments=snap.payments.limit(0),
        customers=snap.customers,
        defaulters=snap.defaulters,
        loans=snap.loans,
        accounts=snap.accounts,
    )
    rows = scoring.financial_points(snap).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["member_id"] is None and r["first_name"] is None
    assert (r["delinq_pts"], r["hardship_pts"], r["home_pts"]) == (800, 650, 100)
    assert scoring.loan_grade(snap).first()["loan_final_grade"] is None


def test_member_without_defaulter_row_is_not_scored(spark):
    snap = snapshot(spark, [_base()])
    snap = scoring.Snapshot(snap.payments, snap.customers, snap.defaulters.limit(0), snap.loans, snap.accounts)
    assert scoring.loan_grade(snap).count() == 0


def test_member_without_loan_or_account(spark):
    snap = snapshot(spark, [_base()])
    no_loan = scoring.Snapshot(snap.payments, snap.customers, snap.defaulters, snap.loans.limit(0), snap.accounts)
    r = scoring.financial_points(no_loan).first()
    assert r["member_id"] == "M" and r["loan_status_pts"] is None and r["credit_limit_pts"] is None
    no_acc = scoring.Snapshot(snap.payments, snap.customers, snap.defaulters, snap.loans, snap.accounts.limit(0))
    r = scoring.financial_points(no_acc).first()
    assert (r["home_pts"], r["credit_limit_pts"], r["grade_pts"]) == (100, None, None)
    assert scoring.loan_grade(no_acc).first()["loan_final_grade"] is None


def test_two_rows_in_each_loan_level_table_give_sixteen_rows(spark):
    snap = snapshot(spark, [_base(), _base()])
    one_customer = snap.customers.limit(1)
    snap = scoring.Snapshot(snap.payments, one_customer, snap.defaulters, snap.loans, snap.accounts)
    assert scoring.loan_grade(snap).count() == 16


def test_unknown_member_text_never_matches_null(spark):
    snap = snapshot(spark, [_base()])
    null_member = snap.payments.withColumn("member_id", F.lit(None).cast("string"))
    snap = scoring.Snapshot(null_member, snap.customers.withColumn("member_id", F.lit(None).cast("string")),
                            snap.defaulters, snap.loans, snap.accounts)
    assert scoring.payment_points(snap.payments, snap.customers).count() == 0


@pytest.mark.parametrize(
    "last,inst,pts",
    [(49.9, 100, 100), (50, 100, 250), (99.99, 100, 250), (100, 100, 500), (150, 100, 650), (150.01, 100, 800),
     (None, 100, 0), (100, None, 0)],
)
def test_last_payment_boundaries(spark, last, inst, pts):
    df = spark.createDataFrame([(f(last), f(inst))], "x float, i float")
    assert df.select(sc.last_payment_pts("x", "i")).first()[0] == pts


def test_float_instalment_boundary_is_compared_as_double(spark):
    # As floats, 150.3 is above 1.5 x 100.2 once both are widened to double.
    df = spark.createDataFrame([(150.3, 100.2)], "x float, i float")
    assert df.select(sc.last_payment_pts("x", "i")).first()[0] == 800


@pytest.mark.parametrize(
    "total,funded,pts",
    [(5000, 10000, 650), (4999, 10000, 500), (0, 10000, 0), (None, 10000, 0), (-1, 10000, None),
     (5, None, None), (0, None, 0)],
)
def test_total_payment_boundaries(spark, total, funded, pts):
    df = spark.createDataFrame([(f(total), f(funded))], "t float, f double")
    assert df.select(sc.total_payment_pts("t", "f")).first()[0] == pts


@pytest.mark.parametrize("n,delinq,records", [(0, 800, 800), (1, 250, 250), (2, 250, 250), (3, 100, 100),
                                              (5, 100, 100), (6, 0, 100), (None, 0, 100), (-1, None, None)])
def test_count_rule_boundaries(spark, n, delinq, records):
    df = spark.createDataFrame([(n,)], "n int")
    assert df.select(sc.delinq_pts("n"), sc.public_records_pts("n")).first() == (delinq, records)


@pytest.mark.parametrize("flag,pts", [("N", 650), ("Y", 250), (None, 250), ("y", None), ("null", None)])
def test_hardship_flag(spark, flag, pts):
    assert spark.createDataFrame([(flag,)], "f string").select(sc.hardship_pts("f")).first()[0] == pts


@pytest.mark.parametrize(
    "home,pts",
    [("OWN", 800), ("UNKNOWN", 800), ("rent", 500), ("MORTGAGE", 250), ("ANY", 100), (None, 100),
     ("OTHER", None), ("NONE", None), ("null", None)],
)
def test_home_ownership(spark, home, pts):
    assert spark.createDataFrame([(home,)], "h string").select(sc.home_pts("h")).first()[0] == pts


@pytest.mark.parametrize(
    "status,pts",
    [("Fully Paid", 800), ("CURRENT", 500), ("In Grace Period", 250), ("Late (16-30 days)", 100),
     ("LATE (31-120 DAYS)", 100), ("Charged Off", 0), ("Default", None), (None, None)],
)
def test_loan_status(spark, status, pts):
    assert spark.createDataFrame([(status,)], "s string").select(sc.loan_status_pts("s")).first()[0] == pts


@pytest.mark.parametrize(
    "funded,limit,pts",
    [(1000, 10000, 800), (2000, 10000, 650), (3000, 10000, 500), (5000, 10000, 250), (7000, 10000, 100),
     (7001, 10000, 0), (1, 0, 0), (None, 10000, None), (1000, None, None)],
)
def test_credit_limit_boundaries(spark, funded, limit, pts):
    df = spark.createDataFrame([(f(funded), f(limit))], "f double, l float")
    assert df.select(sc.credit_limit_pts("f", "l")).first()[0] == pts


@pytest.mark.parametrize(
    "grade,sub,pts",
    [("A", "A1", 800), ("A", "A5", 160), ("B", "B3", 390), ("E", "E5", 20), ("F", "G2", 0), ("G", "F5", 0),
     ("A", "B1", None), (None, "A1", None), ("a", "a1", None)],
)
def test_grade_points(spark, grade, sub, pts):
    got = spark.createDataFrame([(grade, sub)], "g string, s string").select(sc.grade_pts("g", "s")).first()[0]
    assert (None if got is None else float(got)) == pts


def test_null_score_has_no_grade(spark):
    df = spark.createDataFrame([(None,), (0.0,), (650.0,), (650.5,)], "s double")
    got = [r[0] for r in df.select(sc.grade_for("s", sc.DEFAULT_CARD.coded_bands)).collect()]
    assert got == [None, "F", "B", "A"]


def test_grade_migration_compares_the_grades_last_known_on_both_dates(spark):
    d1, d2, d3, d4 = (datetime.date(2024, 1, n) for n in (1, 2, 3, 4))
    history = spark.createDataFrame(
        [("up", d1, "C"), ("up", d3, "A"), ("down", d1, "A"), ("down", d2, "B"), ("down", d3, "D"), ("down", d4, "A")]
        + [("no news", d1, "B"), ("new", d3, "A"), ("lost", d1, "A"), ("lost", d3, None), ("gained", d2, None), ("gained", d3, "E")],
        "member_id string, score_date date, documented_grade string",
    )
    got = {tuple(r) for r in scoring.grade_migration(history, d2, d3).collect()}
    assert got == {
        ("up", "C", "A", "up"),
        ("down", "B", "D", "down"),
        ("no news", "B", "B", "same"),
        ("lost", "A", None, None),
        ("gained", None, "E", None),
    }
