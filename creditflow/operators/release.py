"""Loans for outside readers, without places and ages that would single out a borrower."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.columns import age_range
from creditflow.operators.portfolio import newest_row

#: What could tell who a borrower is, and the sign for what was hidden.
TRAITS = ("country", "state", "age_range")
HIDDEN = "*"


def _released_traits(borrowers: DataFrame, least: int) -> DataFrame:
    """For each combination of traits, those to publish instead; combinations to leave out are missing.

    ``borrowers`` holds one row per member.  All later steps work on member counts per
    combination, not on members.
    """
    members = borrowers.groupBy(*TRAITS).agg(F.count("*").alias("members"))
    wider = Window.partitionBy("country", "age_range", F.col("members") >= least)
    level = (
        F.when(F.col("members") >= least, 0).when(F.sum("members").over(wider) >= least, 1).otherwise(2).alias("level")
    )
    levels = members.select(*TRAITS, "members", level)
    # One number: the members left when place and age are hidden.
    rest = levels.where("level = 2").agg(F.sum("members")).first()[0] or 0
    hidden_from = {"state": 1, "country": 2, "age_range": 2}
    return levels.where(F.lit(rest >= least) | (F.col("level") < 2)).select(
        *[F.col(c).alias(f"own_{c}") for c in TRAITS],
        *[F.when(F.col("level") < hidden_from[c], F.col(c)).otherwise(HIDDEN).alias(c) for c in TRAITS],
    )


def anonymised_loans(book: DataFrame, customers: DataFrame, least: int = 10) -> DataFrame:
    """The loan table without ids, in which every published place and age covers ``least`` members or more.

    Rare combinations of country, state and age band lose the state first, then all
    three; if still too few members share them, their loans are left out.  Loans
    without a member count as one member's.
    """
    borrower = newest_row(customers, "mem_id", "load_date").select("mem_id", "country", "state", age_range("age").alias("age_range"))
    loans = book.join(borrower, "mem_id", "left")
    released = _released_traits(loans.select("mem_id", *TRAITS).distinct(), least)
    same = [F.col(f"loans.{c}").eqNullSafe(F.col(f"own_{c}")) for c in TRAITS]
    return (
        loans.alias("loans")
        .join(released.alias("released"), same[0] & same[1] & same[2])
        .select(
            F.trunc("issue_date", "month").alias("issue_month"),
            "funded_amount",
            "term_months",
            "interest_rate",
            "loan_status",
            "purpose",
            "grade",
            *[f"released.{c}" for c in TRAITS],
        )
    )
