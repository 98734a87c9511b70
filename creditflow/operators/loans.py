"""Loan, account and repayment reports over the raw feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.columns import digits_to_int, distinct_rows_ignoring, rate_value, term_months

#: Terms a schedule can be built for (trimmed text) and their instalment counts.
SCHEDULE_TERMS = {"36 months": 36, "60 months": 60}


def payment_schedule(loans: DataFrame) -> DataFrame:
    """One row per monthly instalment of each distinct loan tuple.

    Due dates add calendar months to the issue date, clipped to month end.
    """
    term = F.trim("term")
    n = F.when(term == "36 months", 36).when(term == "60 months", 60)
    base = (
        loans.select("loan_id", "term", "installment", "issue_date")
        .where(
            F.col("loan_id").isNotNull()
            & F.col("installment").isNotNull()
            & F.col("issue_date").isNotNull()
            & term.isin(*SCHEDULE_TERMS)
        )
        .distinct()
    )
    return base.select(
        "loan_id", "issue_date", "installment", F.explode(F.sequence(F.lit(1), n)).alias("instalment_no")
    ).select(
        "loan_id",
        "instalment_no",
        F.add_months("issue_date", F.col("instalment_no")).alias("due_date"),
        F.col("installment").alias("amount"),
    )


#: Collection buckets by days since the last payment: (upper bound, label).
RECENCY_BUCKETS = ((30, "0-30"), (90, "31-90"), (365, "91-365"))


def payment_recency(payments_of_day: DataFrame, as_of: dt.date) -> DataFrame:
    """Days since the last payment as of ``as_of``, bucketed for collections."""
    days = F.datediff(F.lit(as_of), F.col("last_pymnt_d"))
    bucket = F.when(days.isNull(), "unknown").when(days < 0, "future")
    for hi, label in RECENCY_BUCKETS:
        bucket = bucket.when(days <= hi, label)
    bucket = bucket.otherwise("366+")
    return payments_of_day.dropDuplicates().select(
        "loan_id", "latest_transaction_id", days.alias("days_since"), bucket.alias("bucket")
    )


def hardship_summary(defaulters: DataFrame) -> DataFrame:
    """Loans, mean hardship amount and late fees per (hardship flag, type)."""
    return (
        distinct_rows_ignoring(defaulters)
        .groupBy("hardship_flag", "hardship_type")
        .agg(
            F.countDistinct("loan_id").alias("loans"),
            F.avg("hardship_amount").alias("avg_hardship_amount"),
            F.sum("total_rec_late_fee").cast("double").alias("late_fee_total"),
        )
    )


def employment_length_profile(accounts: DataFrame) -> DataFrame:
    """Accounts and mean income per parsed years of employment."""
    return (
        accounts.select(digits_to_int("emp_length").alias("employee_experience"), "annual_inc")
        .groupBy("employee_experience")
        .agg(F.count(F.lit(1)).alias("accounts"), F.avg("annual_inc").alias("avg_income"))
    )


#: Funded amount over annual income: (upper bound, label); the rest is the top band.
INCOME_BANDS = ((0.1, "<0.1"), (0.25, "0.1-0.25"), (0.5, "0.25-0.5"))


def loan_to_income_bands(loans: DataFrame, accounts: DataFrame) -> DataFrame:
    """Loans and mean ratio per band of funded amount to annual income."""
    l = loans.select("loan_id", "fnd_amt").distinct()
    a = accounts.select("loan_id", "annual_inc").distinct()
    inc = F.col("annual_inc").cast("double")
    ratio = F.when(F.col("fnd_amt").isNotNull() & (inc > 0), F.col("fnd_amt") / inc)
    band = F.when(F.col("ratio").isNull(), "unknown")
    for hi, label in INCOME_BANDS:
        band = band.when(F.col("ratio") < hi, label)
    band = band.otherwise(">=0.5")
    return (
        l.join(a, "loan_id", "inner")
        .select("loan_id", ratio.alias("ratio"))
        .withColumn("band", band)
        .groupBy("band")
        .agg(F.countDistinct("loan_id").alias("loans"), F.avg("ratio").alias("avg_ratio"))
    )


def joint_application_summary(accounts: DataFrame) -> DataFrame:
    """Accounts and mean incomes per application type; joint income read from text."""
    joint = F.trim("annual_inc_joint").try_cast("double")
    return accounts.groupBy("application_type").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.avg("annual_inc").alias("avg_income"),
        F.avg(joint).alias("avg_joint_income"),
    )


def monthly_issuance(loans: DataFrame) -> DataFrame:
    """Loans, funded total and mean rate per issue month over distinct loan tuples."""
    tuples = (
        loans.select("loan_id", "issue_date", "fnd_amt", "interest")
        .where(F.col("loan_id").isNotNull() & F.col("issue_date").isNotNull())
        .distinct()
    )
    return (
        tuples.withColumn("issue_month", F.trunc("issue_date", "month"))
        .groupBy("issue_month")
        .agg(
            F.countDistinct("loan_id").alias("loans"),
            F.sum("fnd_amt").alias("funded_total"),
            F.avg(rate_value("interest")).alias("avg_rate"),
        )
    )


def status_mix_by_grade(loans: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct loans per (account grade, loan status), exact text."""
    l = loans.select("loan_id", "loan_status").distinct()
    a = accounts.select("loan_id", "grade").distinct()
    return (
        l.join(a, "loan_id", "inner")
        .groupBy("grade", "loan_status")
        .agg(F.countDistinct("loan_id").alias("loans"))
    )


def interest_by_term_grade(loans: DataFrame, accounts: DataFrame) -> DataFrame:
    """Loans, mean and top rate per (term in months, grade)."""
    l = loans.select("loan_id", "term", "interest").distinct()
    a = accounts.select("loan_id", "grade").distinct()
    return (
        l.join(a, "loan_id", "inner")
        .select("loan_id", "grade", term_months("term").alias("term_months"), rate_value("interest").alias("rate"))
        .groupBy("term_months", "grade")
        .agg(
            F.countDistinct("loan_id").alias("loans"),
            F.avg("rate").alias("avg_rate"),
            F.max("rate").alias("max_rate"),
        )
    )


def charge_off_rate_by_state(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of distinct loans charged off per borrower (country, state)."""
    l = loans.select("loan_id", "mem_id", "loan_status").distinct()
    c = customers.select("mem_id", "country", "state").distinct()
    per_loan = (
        l.join(c, "mem_id", "inner")
        .groupBy("country", "state", "loan_id")
        .agg(F.max((F.lower(F.trim("loan_status")) == "charged off").cast("int")).alias("co"))
    )
    has_loan = F.col("loan_id").isNotNull()
    return (
        per_loan.groupBy("country", "state")
        .agg(
            F.count(F.when(has_loan, F.lit(1))).alias("loans"),
            F.count(F.when(has_loan & (F.col("co") == 1), F.lit(1))).alias("charged_off"),
        )
        .withColumn(
            "charge_off_rate",
            F.when(F.col("loans") > 0, F.col("charged_off") / F.col("loans")),
        )
    )


def member_loan_profile(
    loans: DataFrame,
    accounts: DataFrame,
    payments: DataFrame,
    investors: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """One row per member of the loan feed with loans, accounts, repaid, shares, customer flag.

    Every part is aggregated to one row per member before the final joins, so
    those joins are one-to-one on a shared hash partitioning.
    """
    ml = loans.select("mem_id", "loan_id").where(F.col("mem_id").isNotNull()).distinct()
    best_pay = payments.groupBy("loan_id").agg(F.max("total_pymnt_rec").cast("double").alias("best"))
    base = (
        ml.join(best_pay, "loan_id", "left")
        .groupBy("mem_id")
        .agg(F.count("loan_id").alias("loans"), F.sum("best").alias("repaid"))
    )
    acc = (
        accounts.where(F.col("mem_id").isNotNull())
        .groupBy("mem_id")
        .agg(F.countDistinct("acc_id").alias("accounts"))
    )
    shares = (
        investors.select("loan_id", "investor_loan_id")
        .where(F.col("investor_loan_id").isNotNull())
        .distinct()
    )
    inv = ml.join(shares, "loan_id", "inner").groupBy("mem_id").agg(
        F.countDistinct("investor_loan_id").alias("investor_shares")
    )
    cust = customers.select("mem_id").where(F.col("mem_id").isNotNull()).distinct().withColumn(
        "has_customer", F.lit(True)
    )
    return (
        base.join(acc, "mem_id", "left")
        .join(inv, "mem_id", "left")
        .join(cust, "mem_id", "left")
        .select(
            "mem_id",
            "loans",
            F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"),
            "repaid",
            F.coalesce("investor_shares", F.lit(0)).cast("long").alias("investor_shares"),
            F.coalesce("has_customer", F.lit(False)).alias("has_customer"),
        )
    )


def stratified_sample(loans: DataFrame, accounts: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A ``fraction`` random sample of distinct loans within each account grade.

    Selection hashes (seed, grade, loan_id), so every grade is sampled at the
    same rate independently, and a recomputed partition after an executor loss
    selects exactly the same loans (unlike ``rand()``).
    """
    loan_ids = loans.select("loan_id").where(F.col("loan_id").isNotNull()).distinct()
    graded = loan_ids.join(accounts.select("loan_id", "grade").distinct(), "loan_id", "left")
    buckets = 1_000_000
    pick = F.pmod(F.xxhash64(F.lit(seed), F.col("grade"), F.col("loan_id")), F.lit(buckets)) < F.lit(
        int(fraction * buckets)
    )
    return graded.where(pick).select("grade", "loan_id")


def vintage_charge_off_rates(loans: DataFrame) -> DataFrame:
    """Charge-off rate of each issue-month cohort (vintage) among its closed loans.

    A loan counts as closed when any of its rows is fully paid or charged off,
    and as charged off when any row says so; the rate divides by closed loans.
    """
    status = F.lower(F.trim("loan_status"))
    per_loan = (
        loans.where(F.col("loan_id").isNotNull() & F.col("issue_date").isNotNull())
        .groupBy(F.trunc("issue_date", "month").alias("vintage"), "loan_id")
        .agg(
            F.max(status.isin("fully paid", "charged off").cast("int")).alias("closed"),
            F.max((status == "charged off").cast("int")).alias("co"),
        )
    )
    return (
        per_loan.groupBy("vintage")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.sum(F.coalesce("closed", F.lit(0))).cast("long").alias("closed"),
            F.sum(F.coalesce("co", F.lit(0))).cast("long").alias("charged_off"),
        )
        .withColumn("charge_off_rate", F.when(F.col("closed") > 0, F.col("charged_off") / F.col("closed")))
    )


def status_roll_rates(history: DataFrame) -> DataFrame:
    """Transitions between consecutive status periods of a loan, with their share.

    ``history`` is a type-2 status history (one row per period).  Each period
    followed by another gives one (from, to) transition; ``share`` is the
    transition's part of all transitions leaving the same status.
    """
    following = F.lead("loan_status").over(Window.partitionBy("loan_id").orderBy("valid_from"))
    leaving = F.sum("transitions").over(Window.partitionBy("from_status"))
    return (
        history.withColumn("to_status", following)
        .where(F.col("valid_to").isNotNull())
        .groupBy(F.col("loan_status").alias("from_status"), "to_status")
        .agg(F.count(F.lit(1)).alias("transitions"))
        .withColumn("share", F.col("transitions") / leaving)
    )


#: Days-past-due bands of the delinquency ladder: (upper bound, label); beyond is "90+".
DELINQUENCY_BANDS = ((0, "current"), (30, "1-30"), (60, "31-60"), (90, "61-90"))


def payment_delinquency_ladder(latest_payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Loans and unpaid amount per days-past-due band as of ``as_of``.

    ``latest_payments`` holds each loan's newest payment snapshot.  Days past
    due count from the next payment date (never negative); a loan with no next
    payment date is ``closed``.  ``outstanding`` sums investor funding minus
    total repaid, floored at zero, with missing amounts as zero.
    """
    due = F.col("next_pymnt_d")
    days = F.greatest(F.datediff(F.lit(as_of), due), F.lit(0))
    band = F.when(due.isNull(), "closed")
    for hi, label in DELINQUENCY_BANDS:
        band = band.when(days <= hi, label)
    band = band.otherwise("90+")
    owed = F.greatest(
        F.coalesce(F.col("funded_amnt_inv"), F.lit(0.0)) - F.coalesce(F.col("total_pymnt_rec").cast("double"), F.lit(0.0)),
        F.lit(0.0),
    )
    return (
        latest_payments.select("loan_id", band.alias("band"), owed.alias("owed"))
        .groupBy("band")
        .agg(F.countDistinct("loan_id").alias("loans"), F.sum("owed").alias("outstanding"))
    )
