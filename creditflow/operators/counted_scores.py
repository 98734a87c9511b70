"""Scores of a snapshot as distinct rows with a count.

The joins of :mod:`creditflow.operators.scoring` pair every payment, credit-history,
loan and account row of a member, so n rows in each feed become n**4 score rows.
Reports need only how many there are.  Here each feed is first reduced to what the
rules make of its rows, with a count; then the counts are joined and multiplied.
Spark combines equal rows before each shuffle, so a member with very many rows
costs no task more than their distinct points.

:func:`repeated` turns counted rows back into single ones, spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions import scorecard as sc
from creditflow.functions.scorecard import DEFAULT_CARD, Scorecard
from creditflow.operators.snapshot import IDENTITY, Snapshot

COMPONENTS = ("payment_history_pts", "defaulters_history_pts", "financial_health_pts")

#: How many copies of a row one task writes at a time.
COPIES_TOGETHER = 10_000


def _counted(rows: DataFrame, name: str) -> DataFrame:
    """Distinct rows and how often each occurs."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias(name))


def _times(*counts: str) -> Column:
    """Product of counts; a side without a match stands for one row."""
    product = F.lit(1).cast("long")
    for c in counts:
        product = product * F.coalesce(c, F.lit(1))
    return product


def _payment_side(snap: Snapshot, card: Scorecard) -> DataFrame:
    last = sc.last_payment_pts("last_payment_amount", "installment", card)
    total = sc.total_payment_pts("total_payment_recorded", "funded_amount_investor", card)
    payments = snap.payments.select(*snap.by, "member_id", ((last + total) * F.lit(card.payment_weight)).alias("payment_history_pts"))
    customers = snap.customers.select(*snap.by, *IDENTITY)
    return (
        _counted(payments, "payments")
        .join(_counted(customers, "customers"), [*snap.by, "member_id"])
        .withColumn("matches", _times("payments", "customers"))
        .drop("payments", "customers")
    )


def _history_side(snap: Snapshot, card: Scorecard) -> DataFrame:
    points = (
        sc.delinq_pts("defaulters_2yrs", card)
        + sc.public_records_pts("public_records", card)
        + sc.public_bankruptcies_pts("public_records_bankruptcies", card)
        + sc.enq_pts("enquiries_6mnths", card)
        + sc.hardship_pts("hardship_flag", card)
    )
    return _counted(
        snap.defaulters.select(*snap.by, "member_id", (points * F.lit(card.default_weight)).alias("defaulters_history_pts")), "histories"
    )


def _financial_side(snap: Snapshot, card: Scorecard) -> DataFrame:
    """Every member's loans paired with its accounts; where one is missing, the other stands alone."""
    loans = snap.loans.select(*snap.by, "member_id", sc.loan_status_pts("loan_status", card).alias("status_pts"), "funded_amount")
    accounts = snap.accounts.select(
        *snap.by,
        "member_id",
        (sc.home_pts("home_ownership", card) + sc.grade_pts("grade", "sub_grade", card)).alias("account_pts"),
        "total_high_credit_limit",
    )
    points = F.col("status_pts") + F.col("account_pts") + sc.credit_limit_pts("funded_amount", "total_high_credit_limit", card)
    return (
        _counted(loans, "loans")
        .join(_counted(accounts, "accounts"), [*snap.by, "member_id"], "full")
        .where("member_id IS NOT NULL")
        .groupBy(*snap.by, "member_id", (points * F.lit(card.financial_weight)).alias("financial_health_pts"))
        .agg(F.sum(_times("loans", "accounts")).alias("pairs"))
    )


def counted_components(snap: Snapshot, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Identity, the three weighted sums of points as exact decimals, and ``copies``.

    ``copies`` says how many score rows are like this one.  A credit history without
    a payment and a customer has no identity and no other points.
    """
    history = _history_side(snap, card).withColumnRenamed("member_id", "history_member")
    paid = _payment_side(snap, card).withColumnsRenamed({b: f"paid_{b}" for b in snap.by})
    finances = _financial_side(snap, card).withColumnsRenamed({"member_id": "finance_member"} | {b: f"finance_{b}" for b in snap.by})

    def on(member: str, prefix: str) -> Column:
        same = F.col("history_member") == F.col(member)
        for b in snap.by:
            same &= F.col(b) == F.col(f"{prefix}_{b}")
        return same

    # Both joins keep the history's partitioning; rows without a match never pile up under a NULL key.
    joined = history.join(paid, on("member_id", "paid"), "left").join(
        finances, on("finance_member", "finance") & F.col("matches").isNotNull(), "left"
    )
    return joined.select(*snap.by, *IDENTITY, *COMPONENTS, _times("histories", "matches", "pairs").alias("copies"))


def counted_scores(snap: Snapshot, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Identity, exact ``loan_score`` and ``copies``."""
    score = sum((F.col(c) for c in COMPONENTS[1:]), F.col(COMPONENTS[0]))
    return counted_components(snap, card).select(*snap.by, *IDENTITY, score.alias("loan_score"), "copies")


def counted_grades(snap: Snapshot, card: Scorecard = DEFAULT_CARD, bands=None) -> DataFrame:
    """:func:`counted_scores` with the grade that :func:`~creditflow.operators.scoring.loan_grade` gives."""
    grade = sc.grade_for("loan_score", card.coded_bands if bands is None else bands, card.grades)
    return counted_scores(snap, card).withColumn("loan_final_grade", grade)


def repeated(counted: DataFrame, copies: str = "copies") -> DataFrame:
    """Every row as often as it counts.  The copies of one row are written by many tasks."""
    columns = [c for c in counted.columns if c != copies]
    parts = F.sequence(F.lit(0).cast("long"), F.floor((F.col(copies) - 1) / COPIES_TOGETHER))
    here = F.least(F.lit(COPIES_TOGETHER), F.col(copies) - F.col("part") * COPIES_TOGETHER)
    return (
        counted.where(F.col(copies) > 0)
        .select("*", F.explode(parts).alias("part"))
        .select(*columns, "part", here.alias("here"))
        .repartition(*columns, "part")
        .select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), "here")).alias("copy"))
        .drop("copy")
    )


# Reports ---------------------------------------------------------------------------


def _mean(score: str = "loan_score") -> Column:
    known = F.when(F.col(score).isNotNull(), F.col("copies"))
    return F.try_divide(F.sum(F.col(score).cast("double") * F.col("copies")), F.sum(known))


def score_fanout_by_member(scores: DataFrame) -> DataFrame:
    """Members with more than one score row, and how many distinct scores they got."""
    return (
        scores.where(F.col("member_id").isNotNull())
        .groupBy("member_id", "loan_score")
        .agg(F.sum("copies").alias("copies"))
        .groupBy("member_id")
        .agg(F.sum("copies").alias("score_rows"), F.count("loan_score").alias("distinct_scores"))
        .where("score_rows > 1")
    )


def grade_distribution_by_country(grades: DataFrame) -> DataFrame:
    """Score rows and mean score per (country, grade); NULLs are groups."""
    return grades.groupBy("country", "loan_final_grade").agg(F.sum("copies").alias("score_rows"), _mean().alias("avg_score"))


def score_quantiles_by_country(scores: DataFrame) -> DataFrame:
    """Median and 90th percentile of the scores per country.

    The rules can make only so many different scores, so counting them is exact
    and needs no more room than a sketch.
    """
    order = Window.partitionBy("country").orderBy("loan_score")
    ranked = (
        scores.where(F.col("loan_score").isNotNull())
        .groupBy("country", "loan_score")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("up_to", F.sum("copies").over(order))
        .withColumn("n", F.sum("copies").over(Window.partitionBy("country")))
    )
    at = lambda share: F.min(F.when(F.col("up_to") >= F.col("n") * share, F.col("loan_score"))).cast("double")
    return ranked.groupBy("country").agg(F.max("n").alias("n"), at(0.5).alias("p50"), at(0.9).alias("p90"))


def mean_member_scores(scores: DataFrame, card: Scorecard = DEFAULT_CARD, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per scored member (and ``by``): the mean of the non-NULL scores, with both grades.

    The mean is exact, rounded to four decimals; the grades follow from the
    rounded value.
    """
    # Points have two decimals at most and weights two, so scores in ten-thousandths are whole.
    units = (F.col("loan_score") * 10_000).cast("decimal(19,0)")
    total = F.sum((units * F.col("copies")).cast("decimal(38,0)"))
    n = F.sum(F.when(F.col("loan_score").isNotNull(), F.col("copies"))).cast("decimal(38,0)")
    sums = scores.where(F.col("member_id").isNotNull()).groupBy(*by, "member_id").agg(total.alias("total"), n.alias("n"))
    mean = F.expr("CAST((2 * total + n) DIV (2 * n) AS DECIMAL(19,0)) / 10000").cast("decimal(19,4)")
    return sums.withColumn("loan_score", mean).select(
        *by,
        "member_id",
        F.col("loan_score").cast("double").alias("loan_score"),
        sc.grade_for("loan_score", card.coded_bands, card.grades).alias("loan_final_grade"),
        sc.grade_for("loan_score", card.documented_bands, card.grades).alias("documented_grade"),
    )


def score_summaries(scores: DataFrame) -> DataFrame:
    """``run_date, loan_score, copies``: how often each score occurs on each day.

    The rules can make only so many different scores, so a day's summary stays small.
    """
    known = scores.where(F.col("loan_score").isNotNull())
    return known.groupBy("run_date", F.col("loan_score").cast("double").alias("loan_score")).agg(F.sum("copies").alias("copies"))


def rolling_quantiles(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Number and 10th, 50th and 90th percentile of the scores of each span of ``days`` that ends on a summarised day."""
    ends = summaries.select(F.col("run_date").alias("span_end")).distinct()
    reaches = F.explode(F.sequence("run_date", F.date_add("run_date", days - 1))).alias("span_end")
    counted = (
        summaries.select(reaches, "loan_score", "copies")
        .join(ends, "span_end", "left_semi")
        .groupBy("span_end", "loan_score")
        .agg(F.sum("copies").alias("copies"))
    )
    span = Window.partitionBy("span_end")
    ranked = counted.withColumns({"up_to": F.sum("copies").over(span.orderBy("loan_score")), "scores": F.sum("copies").over(span)})
    at = lambda share: F.min(F.when(F.col("up_to") >= F.col("scores") * share, F.col("loan_score")))
    return ranked.groupBy("span_end").agg(F.max("scores").alias("scores"), at(0.1).alias("p10"), at(0.5).alias("p50"), at(0.9).alias("p90"))
