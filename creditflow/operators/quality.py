"""Data-quality reports over the raw feeds: completeness, repeats, keys, orphans."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.feeds import FEEDS


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_date_row_counts(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per feed and load date, repeats included."""
    return _union_all(
        [
            df.groupBy("load_date").agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(feed).alias("feed"), "load_date", "row_count"
            )
            for feed, df in raw.items()
        ]
    )


def feed_validation_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed and load date: rows, rows missing a declared-required column, share.

    Only SQL NULL counts as missing; the text ``null`` is a value here.
    """
    frames = []
    for feed, df in raw.items():
        missing = None
        for c in FEEDS[feed].required:
            m = F.col(c).isNull()
            missing = m if missing is None else missing | m
        frames.append(
            df.groupBy("load_date")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(missing, F.lit(1))).alias("rows_missing_required"),
            )
            .select(
                F.lit(feed).alias("feed"),
                "load_date",
                "rows",
                "rows_missing_required",
                (F.col("rows_missing_required") / F.col("rows")).alias("missing_share"),
            )
        )
    return _union_all(frames)


def loan_reload_duplicates(loans: DataFrame) -> DataFrame:
    """Loan contents (all columns but load_date, NULL equal to NULL) seen twice or more."""
    content = [c for c in loans.columns if c != "load_date"]
    return (
        loans.groupBy(*content)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("load_date").alias("load_dates"),
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
        )
        .where(F.col("copies") >= 2)
        .select("loan_id", "copies", "load_dates", "first_load_date", "last_load_date")
    )


def surrogate_key_collisions(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Keys that two different source tuples hash to.

    Equal keys mean equal hashed text, and tuples that share a text differ
    only in where the part boundaries fall, so a text's distinct tuples are
    its distinct part-length tuples.  Their set per text is bounded by the
    ways to split the text (a property of the key's width, not of the data),
    merges map-side, and needs one shuffle per feed; the hash is computed only
    for the colliding texts.
    """
    frames = []
    for feed, df in raw.items():
        parts = [F.col(p).cast("string") for p in FEEDS[feed].key_cols]
        frames.append(
            df.select(F.concat(*parts).alias("text"), F.array(*[F.length(p) for p in parts]).alias("split"))
            .where(F.col("text").isNotNull())
            .groupBy("text")
            .agg(F.size(F.collect_set("split")).cast("long").alias("tuples"))
            .where(F.col("tuples") >= 2)
            .select(F.lit(feed).alias("feed"), F.sha2("text", 256).alias("key"), "tuples")
        )
    return _union_all(frames)


def orphan_member_records(feeds: Mapping[str, DataFrame], customers: DataFrame) -> DataFrame:
    """Loan-level rows whose member has no customer record (NULL member included).

    The feeds are stacked and checked with a single anti-join, so the customer
    side is shuffled once.  Rows without a member id are orphans by definition
    and skip the join instead of crowding the partition NULL keys hash to.
    """
    rows = _union_all(
        [df.select(F.lit(feed).alias("feed"), "loan_id", "mem_id", "load_date") for feed, df in feeds.items()]
    )
    members = customers.select("mem_id").where(F.col("mem_id").isNotNull()).distinct()
    keyed = rows.where(F.col("mem_id").isNotNull()).join(members, "mem_id", "left_anti")
    return keyed.select("feed", "loan_id", "mem_id", "load_date").unionByName(rows.where(F.col("mem_id").isNull()))

