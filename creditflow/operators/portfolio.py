"""The standardised loan table and what lenders and investors read from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.columns import distinct_rows_ignoring
from creditflow.functions.quantiles import exact_quantiles

#: Columns of a loan whose extreme values are listed for review.
OUTLIER_MEASURES = ("funded_amount", "interest_rate", "annual_income")


def newest_row(df: DataFrame, key: str, *order: str) -> DataFrame:
    """One row per non-NULL ``key``: the latest by ``order``, NULL earliest.

    Among rows that tie, the greatest counts, compared column by column.  Spark
    keeps only the first row of each key in every partition before the shuffle.
    """
    rest = [c for c in df.columns if c not in (key, *order)]
    newest = Window.partitionBy(key).orderBy(*[F.desc_nulls_last(c) for c in (*order, *rest)])
    ranked = df.where(F.col(key).isNotNull()).withColumn("_place", F.row_number().over(newest))
    return ranked.where("_place = 1").drop("_place")


def _label(column: str) -> Column:
    """Text without outer spaces, in upper case; empty text and ``NULL`` are NULL."""
    text = F.upper(F.trim(column))
    return F.when(~text.isin("", "NULL"), text).alias(column)


def _number(column: str, dtype: str) -> Column:
    """The number in a text such as ``' 36 months'`` or ``'13.56%'``, else NULL."""
    return F.regexp_replace(column, "months|%| ", "").try_cast(dtype)


def standard_loans(loans: DataFrame, *more: str) -> DataFrame:
    """The newest record of every loan with standardised terms, and its raw columns ``more``."""
    return newest_row(loans.where("loan_id <> 'null'"), "loan_id", "load_date").select(
        "loan_id",
        "mem_id",
        "issue_date",
        F.col("fnd_amt").alias("funded_amount"),
        _number("term", "int").alias("term_months"),
        _number("interest", "double").alias("interest_rate"),
        _label("loan_status"),
        _label("purpose"),
        *more,
    )


def loan_book(
    loans: DataFrame,
    accounts: DataFrame,
    defaulters: DataFrame | None = None,
    payments: DataFrame | None = None,
) -> DataFrame:
    """One standardised row per loan, each feed giving its newest row of the loan.

    Loans without an id, or with the text ``null`` for one, are left out.  A feed
    without the loan leaves its columns NULL; a feed not given leaves them out.
    All feeds are shuffled once, on the loan id.
    """
    book = standard_loans(loans)
    account = newest_row(accounts, "loan_id", "load_date").select(
        "loan_id", _label("grade"), _label("home_ownership"), F.col("annual_inc").alias("annual_income")
    )
    book = book.join(account, "loan_id", "left")
    if defaulters is not None:
        book = book.join(newest_row(defaulters, "loan_id", "load_date").select("loan_id", "delinq_2yrs"), "loan_id", "left")
    if payments is not None:
        repaid = newest_row(payments, "loan_id", "last_pymnt_d", "load_date").select(
            "loan_id", F.col("total_pymnt_rec").alias("total_paid"), F.col("last_pymnt_d").alias("last_payment_date")
        )
        book = book.join(repaid, "loan_id", "left")
    return book


def loan_outliers(book: DataFrame) -> DataFrame:
    """Loans with an amount, rate or income far outside the quartiles of their grade.

    Far means more than one and a half times the distance between the quartiles.
    """
    measured = book.select("loan_id", "grade", *[F.col(m).cast("double").alias(m) for m in OUTLIER_MEASURES]).unpivot(
        ["loan_id", "grade"], list(OUTLIER_MEASURES), "measure", "value"
    )
    quartiles = exact_quantiles(measured, ["grade", "measure"], "value", {"q1": 0.25, "q3": 0.75})
    margin = 1.5 * (F.col("q3") - F.col("q1"))
    limits = quartiles.select(
        F.col("grade").alias("_grade"),
        F.col("measure").alias("_measure"),
        (F.col("q1") - margin).alias("low"),
        (F.col("q3") + margin).alias("high"),
    )
    same_group = F.col("grade").eqNullSafe(F.col("_grade")) & (F.col("measure") == F.col("_measure"))
    return (
        measured.join(limits, same_group, "inner")
        .where("value < low OR value > high")
        .select("loan_id", "measure", "grade", "value", "low", "high")
    )


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole != 0, part / whole)


def is_charged_off() -> Column:
    """Whether a loan of the loan table was charged off."""
    return F.coalesce(F.col("loan_status") == "CHARGED OFF", F.lit(False))


def is_closed() -> Column:
    """Whether a loan of the loan table is repaid or charged off; unknown states are open."""
    return is_charged_off() | F.coalesce(F.col("loan_status") == "FULLY PAID", F.lit(False))


def unpaid_gap() -> Column:
    """What was funded of a loan and not repaid yet, never below 0; unknown amounts are 0."""
    funded, paid = F.coalesce("funded_amount", F.lit(0.0)), F.coalesce(F.col("total_paid").cast("double"), F.lit(0.0))
    return F.greatest(funded - paid, F.lit(0.0))


def expected_loss_by_grade(book: DataFrame) -> DataFrame:
    """Loss to expect on open loans per grade, from the closed loans of the grade.

    A loan's gap is what was funded but not yet repaid.  The expected loss is the
    open loans' gap times the charge-off rate times the part of a charged-off
    loan's amount that is usually lost.
    """
    charged_off, closed, gap = is_charged_off(), is_closed(), unpaid_gap()
    funded = F.coalesce("funded_amount", F.lit(0.0))

    def total(condition: Column, amount: Column) -> Column:
        return F.sum(F.when(condition, amount).otherwise(0.0))

    return (
        book.groupBy("grade")
        .agg(
            F.count_if(~closed).alias("open_loans"),
            F.count_if(closed).alias("closed_loans"),
            F.count_if(charged_off).alias("charged_off_loans"),
            _ratio(total(charged_off, gap), total(charged_off, funded)).alias("loss_severity"),
            total(~closed, gap).alias("open_exposure"),
        )
        .withColumn("charge_off_rate", _ratio(F.col("charged_off_loans"), F.col("closed_loans")))
        .select(
            "grade",
            "open_loans",
            "closed_loans",
            "charged_off_loans",
            "charge_off_rate",
            "loss_severity",
            "open_exposure",
            (F.col("open_exposure") * F.col("charge_off_rate") * F.col("loss_severity")).alias("expected_loss"),
        )
    )


def _charged_off(status: str = "loan_status") -> Column:
    return F.coalesce(F.lower(F.trim(status)) == "charged off", F.lit(False))


def investor_shares(investors: DataFrame) -> DataFrame:
    """``investor_id, loan_id, amount``: what each investor put into each loan; re-sent shares count once."""
    return (
        distinct_rows_ignoring(investors, cluster_by=("investor_id", "loan_id"))
        .groupBy("investor_id", "loan_id")
        .agg(F.coalesce(F.sum("loan_funded_amt"), F.lit(0.0)).alias("amount"))
    )


def investor_returns(investors: DataFrame, loans: DataFrame, payments: DataFrame) -> DataFrame:
    """What each investor's shares have paid back, and how much sits in charged-off loans.

    A loan's repayments belong to its shares in proportion.  Shares of a loan
    without a funded or a repaid amount are untraced.  Re-sent shares count once.
    An investor's shares of one loan are added up first, so a large investor is
    spread over its loans before the join.
    """
    shares = investor_shares(investors)
    funded = loans.groupBy("loan_id").agg(F.max("fnd_amt").alias("funded"), F.max(_charged_off()).alias("lost"))
    repaid = payments.groupBy("loan_id").agg(F.max("total_pymnt_rec").cast("double").alias("repaid"))
    traced = F.coalesce((F.col("funded") > 0) & F.col("repaid").isNotNull(), F.lit(False))
    earned = F.col("amount") / F.col("funded") * F.col("repaid")

    def total(condition: Column, amount: Column) -> Column:
        return F.sum(F.when(condition, amount).otherwise(0.0))

    return (
        shares.join(funded, "loan_id", "left")
        .join(repaid, "loan_id", "left")
        .groupBy("investor_id")
        .agg(
            F.sum("amount").alias("invested"),
            total(~traced, F.col("amount")).alias("untraced"),
            total(traced, earned).alias("received"),
            total(F.coalesce("lost", F.lit(False)), F.col("amount")).alias("charged_off"),
            _ratio(total(traced, earned), total(traced, F.col("amount"))).alias("return_ratio"),
        )
    )


def recovery_on_charged_off(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Amount repaid before charge-off against the amount funded, per issue month.

    A loan's charge-off day is the first drop that reports it so.  Payments are
    reduced to one row per loan and drop before they meet the loans.
    """
    lost = (
        loans.where(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(
            F.min(F.when(_charged_off(), F.col("load_date"))).alias("lost_on"),
            F.max("fnd_amt").alias("funded"),
            F.trunc(F.min("issue_date"), "month").alias("issue_month"),
        )
        .where(F.col("lost_on").isNotNull())
    )
    paid = payments.groupBy("loan_id", "load_date").agg(F.max("total_pymnt_rec").cast("double").alias("paid"))
    per_loan = (
        lost.join(paid, "loan_id", "left")
        .groupBy("loan_id", "issue_month", "funded")
        .agg(F.max(F.when(F.col("load_date") <= F.col("lost_on"), F.col("paid"))).alias("repaid"))
    )
    known = F.col("funded").isNotNull() & F.col("repaid").isNotNull()
    return (
        per_loan.groupBy("issue_month")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count_if(~known).alias("loans_unknown"),
            F.sum(F.when(known, F.col("funded")).otherwise(0.0)).alias("funded_total"),
            F.sum(F.when(known, F.col("repaid")).otherwise(0.0)).alias("repaid_total"),
        )
        .withColumn("repaid_share", _ratio(F.col("repaid_total"), F.col("funded_total")))
    )


def repeat_borrowing_cohorts(loans: DataFrame) -> DataFrame:
    """Members of each first-loan month that come back, by months since that first loan.

    Loans are counted per member and month first, so even a member with very many
    loans has no more rows than there are months.
    """
    month = F.trunc("issue_date", "month")
    monthly = (
        loans.where("mem_id <> 'null' AND loan_id <> 'null' AND issue_date IS NOT NULL")
        .groupBy("mem_id", "loan_id")
        .agg(F.min("issue_date").alias("issue_date"))
        .groupBy("mem_id", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("loans"))
        .withColumn("first_month", F.min("month").over(Window.partitionBy("mem_id")))
    )
    cohort = Window.partitionBy("first_month")
    return (
        monthly.groupBy("first_month", F.months_between("month", "first_month").cast("int").alias("months_later"))
        .agg(F.count(F.lit(1)).alias("members"), F.sum("loans").alias("loans"))
        .withColumn("retention", F.col("members") / F.max(F.when(F.col("months_later") == 0, F.col("members"))).over(cohort))
    )


def portfolio_over_time(loans: DataFrame) -> DataFrame:
    """Loans and funded total per status as known on each drop day.

    Every version of a loan is added to its status on the day it came and taken out
    on the day of the next one.  Summed up per day and status these changes are few;
    running totals over them give every day without listing all loans again.
    """
    later = Window.partitionBy("loan_id").orderBy("load_date")
    versions = (
        loans.where(F.col("loan_id").isNotNull())
        .groupBy("loan_id", "load_date")
        .agg(F.max(_label("loan_status")).alias("loan_status"), F.coalesce(F.max("fnd_amt"), F.lit(0.0)).alias("amount"))
        .withColumn("until", F.lead("load_date").over(later))
    )
    change = lambda day, sign: F.struct(F.col(day).alias("as_of"), F.lit(sign).alias("sign"))
    changes = (
        versions.select("loan_status", "amount", F.explode(F.array(change("load_date", 1), change("until", -1))).alias("change"))
        .where("change.as_of IS NOT NULL")
        .groupBy("change.as_of", "loan_status")
        .agg(F.sum("change.sign").alias("loans"), F.sum((F.col("amount") * F.col("change.sign")).cast("decimal(38,6)")).alias("funded_total"))
    )
    status = Window.partitionBy("loan_status").orderBy("as_of")
    totals = changes.select(
        "loan_status",
        F.col("as_of").alias("since"),
        F.lead("as_of").over(status).alias("before"),
        F.sum("loans").over(status).alias("loans"),
        F.sum("funded_total").over(status).cast("double").alias("funded_total"),
    ).where("loans > 0")
    # One entry per drop day; a total holds on each of them until the status changes again.
    days = F.array(*(F.lit(r[0]) for r in loans.select("load_date").distinct().orderBy("load_date").collect())).cast("array<date>")
    holds = F.filter(days, lambda d: (d >= F.col("since")) & (F.col("before").isNull() | (d < F.col("before"))))
    return totals.select(F.explode(holds).alias("as_of"), "loan_status", "loans", "funded_total")
