"""Current-state tables and type-2 histories built from the daily drops.

Skew: one id may hold a large share of rows.  The "latest version" tables keep
only first-ranked rows, which Spark does in every partition before the shuffle,
so an id's older versions never travel.  The histories first collapse rows to one per (id, day);
an id then has at most one row per drop day, which bounds each window
partition by the number of drop days, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str, order: str = "load_date") -> DataFrame:
    """Rows of each ``key`` carrying its latest ``order`` value, exact repeats collapsed.

    Rows with a NULL key are left out.  Distinct rows that share the latest
    value are all kept, as an upsert by ``key`` applied drop by drop would.
    """
    newest = Window.partitionBy(key).orderBy(F.desc(order))
    ranked = df.where(F.col(key).isNotNull()).withColumn("_rank", F.rank().over(newest))
    return ranked.where(F.col("_rank") == 1).select(*df.columns).dropDuplicates()


def merge_drop(current: DataFrame, drop: DataFrame, key: str, order: str = "load_date") -> DataFrame:
    """Upsert one drop into a current-state table by ``key``.

    Ids absent from the drop keep their rows; ids present keep whichever
    version is later (ties keep both distinct versions).  Reapplying a drop
    changes nothing.
    """
    return latest_versions(current.unionByName(drop), key, order)


def payment_latest_snapshot(payments: DataFrame) -> DataFrame:
    """Each loan's newest payment snapshot: latest payment date, then latest drop.

    A NULL payment date ranks earliest; an older snapshot re-sent in a later
    drop does not displace a newer one.
    """
    newest = Window.partitionBy("loan_id").orderBy(F.desc_nulls_last("last_pymnt_d"), F.desc("load_date"))
    ranked = payments.where(F.col("loan_id").isNotNull()).withColumn("_rank", F.rank().over(newest))
    return ranked.where(F.col("_rank") == 1).select(*payments.columns).dropDuplicates()


def _nullsafe_differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def type2_history(df: DataFrame, key: str, value: str, day: str = "load_date") -> DataFrame:
    """Validity periods of ``value`` per ``key`` across drop days.

    Per (key, day) the value is the greatest non-NULL one.  A new period starts
    on the first day and whenever the value changes (NULL-safe).  ``valid_to``
    is the next period's start, NULL for the current one.
    """
    daily = (
        df.where(F.col(key).isNotNull())
        .groupBy(key, day)
        .agg(F.max(value).alias(value))
    )
    w = Window.partitionBy(key).orderBy(day)
    starts = daily.withColumn("_prev", F.lag(value).over(w)).withColumn(
        "_first", F.row_number().over(w) == 1
    ).where(F.col("_first") | _nullsafe_differs(F.col(value), F.col("_prev")))
    w2 = Window.partitionBy(key).orderBy(day)
    return starts.select(
        key,
        value,
        F.col(day).alias("valid_from"),
        F.lead(day).over(w2).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def loan_status_history(loans: DataFrame) -> DataFrame:
    """Type-2 history of each loan's status over the drops."""
    return type2_history(loans, "loan_id", "loan_status")


def premium_status_history(customers: DataFrame) -> DataFrame:
    """Type-2 history of each customer's premium flag over the drops."""
    return type2_history(customers, "cust_id", "prm_status")


def known_rows(df: DataFrame, news: DataFrame, member: str, record: tuple[str, ...], day: str = "load_date") -> DataFrame:
    """What was known of each member on each of its news days.

    ``news`` holds distinct (``member``, ``day``) pairs.  For each pair come the
    distinct rows of the member up to that day that carry the latest day of their
    ``record``; ``day`` is then the news day.  Every row first gets the day on which
    a later version replaces it, so the join returns only rows that are valid.
    """
    later = (
        Window.partitionBy(member, *record)
        .orderBy(F.unix_date(day))
        .rangeBetween(1, Window.unboundedFollowing)
    )
    versions = (
        df.where(F.col(member).isNotNull())
        .dropDuplicates()
        .withColumn("_until", F.min(day).over(later))
        .withColumnRenamed(day, "_from")
    )
    valid = (F.col(day) >= F.col("_from")) & (F.col("_until").isNull() | (F.col(day) < F.col("_until")))
    return versions.join(news, member, "inner").where(valid).select(*df.columns)
