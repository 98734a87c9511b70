"""Customer summaries by place, age band and premium status.

Inputs are ``customer_details`` work rows (clean column names) of every load
date unless a snapshot is passed in: reloads count again, which is the
published behaviour.  Distinct member counts are computed in two aggregation
levels, first per (place, member) and then per place, which is what a single
``countDistinct`` costs anyway but lets several distinct measures share one
shuffle instead of an ``Expand`` that copies every row per measure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.columns import age_range, is_premium


def premium_customers(customers: DataFrame) -> DataFrame:
    """Rows whose premium flag is exactly ``'TRUE'``."""
    return customers.where(is_premium())


def customer_counts(customers: DataFrame) -> DataFrame:
    """Rows per (state, country); NULL is a group of its own."""
    return customers.groupBy("state", "country").agg(F.count(F.lit(1)).alias("total_count"))


def premium_counts(customers: DataFrame) -> DataFrame:
    """Distinct non-NULL premium members per (country, state)."""
    return (
        premium_customers(customers)
        .where(F.col("member_id").isNotNull())
        .groupBy("country", "state")
        .agg(F.countDistinct("member_id").alias("total_premium_members_count"))
    )


def premium_age_counts(customers: DataFrame) -> DataFrame:
    """Premium rows (not distinct members) per (country, age band)."""
    return (
        premium_customers(customers)
        .select("country", age_range("age").alias("age_range"))
        .groupBy("country", "age_range")
        .agg(F.count(F.lit(1)).alias("total_members"))
    )


def average_age(customers: DataFrame) -> DataFrame:
    """Mean non-NULL age per (state, country) as text: two decimals, thousands commas."""
    return customers.groupBy("state", "country").agg(
        F.format_number(F.avg("age"), 2).alias("average_age")
    )


def _member_level(customers: DataFrame, with_age: bool = False) -> DataFrame:
    """First aggregation level: one row per (country, state, member_id)."""
    measures = [F.count(F.lit(1)).alias("rows"), F.max(is_premium().cast("int")).alias("premium")]
    if with_age:
        measures += [F.sum("age").alias("age_sum"), F.count("age").alias("age_n")]
    return (
        customers.where(F.col("country").isNotNull() & F.col("state").isNotNull())
        .groupBy("country", "state", "member_id")
        .agg(*measures)
    )


def premium_percentage(customers: DataFrame) -> DataFrame:
    """Share of premium members among customer rows per (country, state).

    ``round(premium members / rows * 100, 2)``, dividing first; places with a
    NULL country or state or no premium member are left out.  Rows loaded on
    several days all count, so reloads dilute the share.
    """
    per_member = _member_level(customers)
    member = F.col("member_id").isNotNull()
    return (
        per_member.groupBy("country", "state")
        .agg(
            F.sum("rows").alias("total"),
            F.count(F.when(member & (F.col("premium") == 1), F.lit(1))).alias("premium"),
        )
        .where(F.col("premium") > 0)
        .select(
            "country",
            "state",
            F.round(F.col("premium") / F.col("total") * 100, 2).alias("percent_of_premium_members"),
        )
    )


def state_customer_dashboard(customers: DataFrame) -> DataFrame:
    """One row per (country, state): rows, members, premium members, share and mean age."""
    per_member = _member_level(customers, with_age=True)
    member = F.col("member_id").isNotNull()
    return (
        per_member.groupBy("country", "state")
        .agg(
            F.sum("rows").alias("customer_rows"),
            F.count(F.when(member, F.lit(1))).alias("members"),
            F.count(F.when(member & (F.col("premium") == 1), F.lit(1))).alias("premium_members"),
            (F.sum("age_sum") / F.sum("age_n")).alias("mean_age"),
        )
        .select(
            "country",
            "state",
            "customer_rows",
            "members",
            "premium_members",
            F.when(F.col("members") > 0, F.col("premium_members") / F.col("members")).alias("premium_share"),
            "mean_age",
        )
    )


def approx_distinct_members_by_state(customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct members per (country, state).

    Each group keeps a fixed-size sketch (about 12 KB at ``rsd=0.01``), so the
    cost is one pass with map-side merging whatever the member count.
    """
    return customers.groupBy("country", "state").agg(
        F.approx_count_distinct("member_id", rsd).cast("long").alias("members_estimate")
    )
