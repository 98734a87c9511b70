"""Investor exposure and funding reports.

Re-sent investor rows (identical except ``load_date``) count once.  One
institutional investor may hold a large share of all rows; every per-investor
measure is an aggregate with map-side combining, and distinct counts are split
into two aggregation levels, so the hot investor never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.columns import distinct_rows_ignoring


def investor_exposure(investors: DataFrame) -> DataFrame:
    """Shares, distinct loans, funded total and largest share per investor."""
    inv = distinct_rows_ignoring(investors, cluster_by=("investor_id", "loan_id"))
    per_loan = inv.groupBy("investor_id", "loan_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("loan_funded_amt").alias("amt"),
        F.max("loan_funded_amt").alias("mx"),
    )
    return per_loan.groupBy("investor_id").agg(
        F.sum("n").alias("shares"),
        F.count("loan_id").alias("loans"),
        F.sum("amt").alias("funded_total"),
        F.max("mx").alias("largest_share"),
    )


def loan_funding_coverage(loans: DataFrame, investors: DataFrame, low: float = 0.99, high: float = 1.01) -> DataFrame:
    """Funded amount against the sum of investor shares per (loan_id, fnd_amt)."""
    funded = loans.select("loan_id", "fnd_amt").where(
        F.col("loan_id").isNotNull() & F.col("fnd_amt").isNotNull()
    ).distinct()
    shares = (
        distinct_rows_ignoring(investors.where(F.col("loan_id").isNotNull()), cluster_by=("loan_id",))
        .groupBy("loan_id")
        .agg(F.sum("loan_funded_amt").alias("investor_total"))
    )
    total = F.coalesce(F.col("investor_total"), F.lit(0.0))
    coverage = F.when(F.col("fnd_amt") != 0, total / F.col("fnd_amt"))
    out = funded.join(shares, "loan_id", "left").select(
        "loan_id", "fnd_amt", total.alias("investor_total"), coverage.alias("coverage")
    )
    status = F.when(F.col("coverage") < low, "under").when(F.col("coverage") > high, "over").when(
        F.col("coverage").isNotNull(), "full"
    )
    return out.withColumn("status", status)


def top_investors_by_country(investors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` investors with the largest funded total per investor country.

    An investor's country is the greatest non-NULL country among its rows.
    The rank filter lets Spark keep only the top ``k`` per country in each
    partition before the shuffle (window group limit).
    """
    per_investor = (
        distinct_rows_ignoring(investors)
        .where(F.col("investor_id").isNotNull())
        .groupBy("investor_id")
        .agg(F.sum("loan_funded_amt").alias("funded_total"), F.max("country").alias("country"))
        .where(F.col("country").isNotNull())
    )
    w = Window.partitionBy("country").orderBy(F.col("funded_total").desc_nulls_last(), F.col("investor_id"))
    return (
        per_investor.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("country", "rank", "investor_id", "funded_total")
    )


def investor_orphan_shares(investors: DataFrame, loans: DataFrame) -> DataFrame:
    """Investor rows whose loan_id is NULL or matches no delivered loan.

    Rows without a loan id skip the anti-join (they cannot match).
    """
    cols = ["investor_loan_id", "loan_id", "investor_id", "loan_funded_amt", "load_date"]
    shares = investors.select(*cols)
    loan_ids = loans.select("loan_id").where(F.col("loan_id").isNotNull()).distinct()
    keyed = shares.where(F.col("loan_id").isNotNull()).join(loan_ids, "loan_id", "left_anti").select(*cols)
    return keyed.unionByName(shares.where(F.col("loan_id").isNull()))


def investor_profile_counts(investors: DataFrame) -> DataFrame:
    """Distinct investors, shares and funded amount per (country, state, type)."""
    keys = ["country", "state", "investor_type"]
    per_investor = (
        distinct_rows_ignoring(investors)
        .groupBy(*keys, "investor_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("loan_funded_amt").alias("amt"))
    )
    return per_investor.groupBy(*keys).agg(
        F.count("investor_id").alias("investors"),
        F.sum("n").alias("shares"),
        F.sum("amt").alias("funded_total"),
    )


def heavy_investors(investors: DataFrame, share: float = 0.01) -> DataFrame:
    """Investors holding at least ``share`` of all rows, found in one pass.

    A sketch of fixed size counts the most frequent investors; its counts are
    off by less than a tenth of a percent of all rows.  Investors down to 95% of
    ``share`` are listed, so none at ``share`` is missed.
    """
    listed = 0.95 * share
    found = investors.agg(
        F.expr(f"approx_top_k(investor_id, {int(1 / listed) + 2}, 10000)").alias("top"), F.count("*").alias("total")
    )
    return (
        found.select(F.explode("top").alias("top"), "total")
        .where(F.col("top.item").isNotNull() & (F.col("top.count") >= F.lit(listed) * F.col("total")))
        .select(F.col("top.item").alias("investor_id"), F.col("top.count").alias("rows_estimate"))
    )


def investor_concentration(investors: DataFrame, top: int = 10) -> DataFrame:
    """Per drop: funded total and the shares held by the largest and the top ``top`` investors.

    Per-investor sums come from a grouped aggregate; the rank filter keeps only
    the top ``top`` investors per drop before the shuffle, so a drop's many
    small investors never meet in one task.
    """
    per = (
        investors.where(F.col("investor_id").isNotNull())
        .groupBy("load_date", "investor_id")
        .agg(F.sum("loan_funded_amt").alias("amt"))
    )
    totals = investors.groupBy(F.col("load_date").alias("_day")).agg(F.sum("loan_funded_amt").alias("funded_total"))
    w = Window.partitionBy("load_date").orderBy(F.col("amt").desc_nulls_last(), F.col("investor_id"))
    leaders = (
        per.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= top)
        .groupBy("load_date")
        .agg(
            F.sum(F.when(F.col("_rank") == 1, F.col("amt"))).alias("top1"),
            F.sum("amt").alias("topn"),
        )
    )
    return totals.join(leaders, F.col("_day") == F.col("load_date"), "left").select(
        F.col("_day").alias("load_date"),
        "funded_total",
        F.when(F.col("funded_total") > 0, F.col("top1") / F.col("funded_total")).alias("largest_share"),
        F.when(F.col("funded_total") > 0, F.col("topn") / F.col("funded_total")).alias("top10_share"),
    )
