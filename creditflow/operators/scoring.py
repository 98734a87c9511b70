"""Borrower scoring over one day's snapshot of five work tables.

Join shape (all on member id, NULL never matching, every matching pair kept):

1. payments INNER customers -> payment points;
2. defaulters LEFT payment points -> credit-history points; an unmatched
   defaulter row keeps NULL identity;
3. ... LEFT loans, LEFT accounts -> financial-health points.

Scale notes.  Steps 2-3 join on the *defaulter's* member id, gated by a
"matched" flag, instead of the payment side's id (which is NULL for unmatched
rows).  The two are equal whenever the gate is open, so the result is the
same, but every join now shares one hash partitioning: each input is shuffled
once and no intermediate result is shuffled again.  Defaulter rows whose own
member id is NULL can match nothing; they skip the joins entirely instead of
piling into the single partition that NULL keys hash to.

A member with n rows in each of the four loan-level tables yields n**4 score
rows; that fan-out is part of the published result and is never deduplicated.
Scores and grades are therefore computed on counted rows
(:mod:`creditflow.operators.counted_scores`) and repeated at the very end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditflow.functions import scorecard as sc
from creditflow.functions.scorecard import DEFAULT_CARD, Scorecard
from creditflow.operators.counted_scores import COMPONENTS, counted_components, counted_grades, counted_scores, repeated
from creditflow.operators.snapshot import IDENTITY, Snapshot

PAYMENT_POINT_COLS = ("last_payment_pts", "total_payment_pts")
DEFAULT_POINT_COLS = ("delinq_pts", "public_records_pts", "public_bankruptcies_pts", "enq_pts", "hardship_pts")
FINANCIAL_POINT_COLS = ("loan_status_pts", "home_pts", "credit_limit_pts", "grade_pts")
GRADED_COLS = IDENTITY + ("loan_score", "loan_final_grade")


def _on(left: DataFrame, lkey: str, right: DataFrame, rkey: str, by: tuple[str, ...], prefix: str):
    """Join condition on the member key plus the ``by`` columns (right side prefixed)."""
    cond = left[lkey] == right[rkey]
    for b in by:
        cond = cond & (left[b] == right[f"{prefix}{b}"])
    return cond


def _prefixed(by: tuple[str, ...], prefix: str):
    return [F.col(b).alias(f"{prefix}{b}") for b in by]


def payment_points(
    payments: DataFrame, customers: DataFrame, card: Scorecard = DEFAULT_CARD, by: tuple[str, ...] = ()
) -> DataFrame:
    """Payments inner-join customers; last-payment and total-repaid points."""
    p = payments.select(
        *_prefixed(by, "p_"),
        F.col("member_id").alias("p_member"),
        "last_payment_amount",
        "installment",
        "total_payment_recorded",
        "funded_amount_investor",
    )
    c = customers.select(*by, "member_id", "state", "country", "first_name", "last_name")
    return p.join(c, _on(c, "member_id", p, "p_member", by, "p_"), "inner").select(
        *by,
        "member_id",
        "state",
        "country",
        "first_name",
        "last_name",
        sc.last_payment_pts("last_payment_amount", "installment", card).alias("last_payment_pts"),
        sc.total_payment_pts("total_payment_recorded", "funded_amount_investor", card).alias("total_payment_pts"),
    )


_PP_COLS = ("member_id", "state", "country", "first_name", "last_name") + PAYMENT_POINT_COLS
_DEF_INPUTS = ("defaulters_2yrs", "public_records", "public_records_bankruptcies", "enquiries_6mnths", "hardship_flag")
_LOAN_INPUTS = (("loan_status", T.StringType()), ("funded_amount", T.DoubleType()))
_ACCOUNT_INPUTS = (
    ("home_ownership", T.StringType()),
    ("total_high_credit_limit", T.FloatType()),
    ("grade", T.StringType()),
    ("sub_grade", T.StringType()),
)


def _default_points_cols(card: Scorecard) -> list[Column]:
    return [
        sc.delinq_pts("defaulters_2yrs", card).alias("delinq_pts"),
        sc.public_records_pts("public_records", card).alias("public_records_pts"),
        sc.public_bankruptcies_pts("public_records_bankruptcies", card).alias("public_bankruptcies_pts"),
        sc.enq_pts("enquiries_6mnths", card).alias("enq_pts"),
        sc.hardship_pts("hardship_flag", card).alias("hardship_pts"),
    ]


def _financial_points_cols(card: Scorecard) -> list[Column]:
    return [
        sc.loan_status_pts("loan_status", card).alias("loan_status_pts"),
        sc.home_pts("home_ownership", card).alias("home_pts"),
        sc.credit_limit_pts("funded_amount", "total_high_credit_limit", card).alias("credit_limit_pts"),
        sc.grade_pts("grade", "sub_grade", card).alias("grade_pts"),
    ]


def _defaulter_sides(defaulters: DataFrame, by: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    d = defaulters.select(*by, F.col("member_id").alias("d_member"), *_DEF_INPUTS)
    return d.where(F.col("d_member").isNotNull()), d.where(F.col("d_member").isNull())


def _null_cols(names, dtype=None) -> list[Column]:
    out = []
    for n in names:
        if isinstance(n, tuple):
            n, t = n
        else:
            t = dtype
        out.append(F.lit(None).cast(t).alias(n))
    return out


def _credit_history_stage(snap: Snapshot, card: Scorecard):
    """Defaulters joined to payment points, the rows without a member id, and the payment-point frame."""
    by = snap.by
    pp = payment_points(snap.payments, snap.customers, card, by).select(*_prefixed(by, "pp_"), *_PP_COLS)
    keyed, unkeyed = _defaulter_sides(snap.defaulters, by)
    joined = (
        keyed.join(pp, _on(keyed, "d_member", pp, "member_id", by, "pp_"), "left")
        .withColumn("matched", pp["member_id"].isNotNull())
        .drop(*[f"pp_{b}" for b in by])
    )
    return joined, unkeyed, pp


def default_points(snap: Snapshot, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Defaulters left-join payment points; credit-history points per row.

    Identity and payment points come from the payment side, so a defaulter row
    without a payment or customer match has them all NULL.
    """
    joined, unkeyed, pp = _credit_history_stage(snap, card)
    pp_types = dict(pp.dtypes)
    unkeyed = unkeyed.select(
        *snap.by, *[F.lit(None).cast(pp_types[c]).alias(c) for c in _PP_COLS], *_DEF_INPUTS
    )
    both = joined.select(*snap.by, *_PP_COLS, *_DEF_INPUTS).unionByName(unkeyed)
    return both.select(*snap.by, *_PP_COLS, *_default_points_cols(card))


def _financial_stage(snap: Snapshot, card: Scorecard) -> DataFrame:
    """All rule inputs per scored row, before any point is computed."""
    by = snap.by
    rows, unkeyed, pp = _credit_history_stage(snap, card)
    carried = [*by, *_PP_COLS, *_DEF_INPUTS]
    for side, prefix, inputs in ((snap.loans, "l", _LOAN_INPUTS), (snap.accounts, "a", _ACCOUNT_INPUTS)):
        names = [n for n, _ in inputs]
        side = side.select(*_prefixed(by, f"{prefix}_"), F.col("member_id").alias(f"{prefix}_member"), *names)
        rows = rows.join(side, _on(rows, "d_member", side, f"{prefix}_member", by, f"{prefix}_") & rows["matched"], "left")
        carried += names
    pp_types = dict(pp.dtypes)
    unkeyed = unkeyed.select(
        *by,
        *[F.lit(None).cast(pp_types[c]).alias(c) for c in _PP_COLS],
        *_DEF_INPUTS,
        *_null_cols(_LOAN_INPUTS),
        *_null_cols(_ACCOUNT_INPUTS),
    )
    return rows.select(*carried).unionByName(unkeyed)


def _points(snap: Snapshot, card: Scorecard) -> DataFrame:
    """Identity and all eleven rule points; ``grade_pts`` stays an exact decimal."""
    stage = _financial_stage(snap, card)
    return stage.select(*snap.by, *_PP_COLS, *_default_points_cols(card), *_financial_points_cols(card))


def financial_points(snap: Snapshot, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Credit-history rows left-joined to loans and accounts, with financial points."""
    pts = _points(snap, card)
    return pts.withColumn("grade_pts", F.col("grade_pts").cast("double"))


def _sum(cols) -> Column:
    total = None
    for c in cols:
        total = F.col(c) if total is None else total + F.col(c)
    return total


def score_components(snap: Snapshot, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Payment, credit-history and financial-health components per scored row."""
    rows = repeated(counted_components(snap, card))
    return rows.select(*snap.by, *IDENTITY, *[F.col(c).cast("double").alias(c) for c in COMPONENTS])


def loan_scores(snap: Snapshot, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Total score per scored row; a non-NULL score lies in [192.5, 3142.5]."""
    rows = repeated(counted_scores(snap, card))
    return rows.withColumn("loan_score", F.col("loan_score").cast("double"))


def loan_grade(snap: Snapshot, card: Scorecard = DEFAULT_CARD, bands=None) -> DataFrame:
    """Grade every scored row; by default with the bands the scoring job applies.

    The applied bands are the rule point levels (A above 650 of a possible
    3142.5), so E and F cannot occur; pass ``bands`` to grade differently.
    Grading compares the exact decimal score; NULL scores stay ungraded.
    """
    rows = repeated(counted_grades(snap, card, bands))
    return rows.withColumn("loan_score", F.col("loan_score").cast("double"))


def loan_grade_documented(snap: Snapshot, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Grade with the documented, higher bands (2500/2000/1500/1000/750)."""
    return loan_grade(snap, card, bands=card.documented_bands)


def off_baseline_payments(points: DataFrame) -> DataFrame:
    """Payment-point rows where either rule departs from 500, in SQL three-valued logic."""
    return points.where((F.col("last_payment_pts") != 500) | (F.col("total_payment_pts") != 500))


def ungraded_borrowers(graded: DataFrame) -> DataFrame:
    """Graded rows that received no grade."""
    return graded.where(F.col("loan_final_grade").isNull())


def borrowers_with_grade(graded: DataFrame, grades=("A",)) -> DataFrame:
    """Graded rows whose grade is one of ``grades``."""
    return graded.where(F.col("loan_final_grade").isin(*grades))


def grade_migration(history: DataFrame, before: dt.date, after: dt.date) -> DataFrame:
    """Each member's grade as last known on two dates, and how it changed.

    ``history`` holds members' ``documented_grade`` per ``score_date``.  Members
    first scored after ``before`` are left out; those without news in between keep
    their grade.
    """
    day = F.col("score_date")
    until_before = F.when(day <= F.lit(before), day)
    g0, g1 = F.col("grade_before"), F.col("grade_after")
    change = F.when(g1 < g0, "up").when(g1 > g0, "down").when(g1 == g0, "same")
    return (
        history.where(day <= F.lit(after))
        .groupBy("member_id")
        .agg(
            F.count(until_before).alias("scored_before"),
            F.max_by("documented_grade", until_before).alias("grade_before"),
            F.max_by("documented_grade", day).alias("grade_after"),
        )
        .where("scored_before > 0")
        .select("member_id", "grade_before", "grade_after", change.alias("change"))
    )


def score_backtest(history: DataFrame, loans: DataFrame) -> DataFrame:
    """How many members of each first grade were charged off afterwards.

    ``history`` holds members' scores per ``score_date``; ``loans (mem_id, loan_status,
    load_date)`` what became of them.  Members count if their first score came while
    they had a loan to repay and none charged off, so no score knows its outcome.
    """
    first = history.groupBy("member_id").agg(
        F.min("score_date").alias("scored"),
        *(F.min_by(c, "score_date").alias(c) for c in ("loan_score", "loan_final_grade", "documented_grade")),
    )
    status = F.coalesce(F.lower(F.trim("loan_status")), F.lit(""))
    # Per member and day two facts are enough of all their loans.
    days = loans.where("mem_id IS NOT NULL").groupBy(F.col("mem_id").alias("member_id"), "load_date").agg(
        F.bool_or(status == "charged off").alias("charged_off"), F.bool_or(status != "fully paid").alias("unpaid")
    )
    known = F.col("load_date") <= F.col("scored")
    members = (
        first.join(days, "member_id")
        .groupBy(*first.columns)
        .agg(
            F.bool_or(known & F.col("charged_off")).alias("failed_before"),
            F.bool_or(known & F.col("unpaid")).alias("open"),
            F.bool_or(~known & F.col("charged_off")).alias("failed"),
        )
        .where("open AND NOT failed_before")
    )
    grades = F.explode(F.array(*(
        F.struct(F.lit(bands).alias("bands"), F.col(grade).alias("grade"))
        for bands, grade in (("coded", "loan_final_grade"), ("documented", "documented_grade"))
    )))
    failed = F.count(F.when(F.col("failed"), 1))
    return (
        members.select("failed", "loan_score", grades.alias("by"))
        .groupBy("by.bands", "by.grade")
        .agg(
            F.count(F.lit(1)).alias("members"),
            failed.alias("charged_off_later"),
            (failed / F.count(F.lit(1))).alias("charge_off_rate"),
            F.avg("loan_score").alias("mean_score"),
        )
    )


def labelled_components(snap: Snapshot, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Unweighted component sums of scored rows whose loan is closed, with the outcome.

    ``label`` is 1 when the row's loan is charged off and 0 when fully paid.
    The loan-status points are left out of the financial sum because the
    status is the outcome being predicted.
    """
    stage = _financial_stage(snap, card)
    status = F.lower(F.trim(F.col("loan_status")))
    pts = stage.where(status.isin("charged off", "fully paid")).select(
        (status == "charged off").cast("int").alias("label"),
        *_default_points_cols(card),
        *_financial_points_cols(card),
        *PAYMENT_POINT_COLS,
    )
    return pts.select(
        _sum(PAYMENT_POINT_COLS).cast("double").alias("payment"),
        _sum(DEFAULT_POINT_COLS).cast("double").alias("history"),
        _sum(("home_pts", "credit_limit_pts", "grade_pts")).cast("double").alias("financial"),
        "label",
    ).dropna()
