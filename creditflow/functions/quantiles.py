"""Exact quantiles of large groups without bringing a group into one task."""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.sources.catalog import checkpoint_table, shared_dir


def exact_quantiles(df: DataFrame, groups: list[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """One row per group with its exact quantiles, interpolated linearly.

    ``quantiles`` maps output columns to fractions.  With n sorted non-NULL
    values counted from 0, fraction p lies at position p(n - 1).

    Equal values are counted first and then dealt out by range, so that every
    slice holds a stretch of the sorted values of its group.  A value's position
    is the number of values in earlier slices plus its place in its own slice; no
    task sees a whole group.  The dealt table is stored, because a second
    evaluation could cut the slices elsewhere.
    """
    spark = df.sparkSession
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    dealt = checkpoint_table(
        counts.repartitionByRange(*groups, value).withColumn("_slice", F.spark_partition_id()),
        f"{shared_dir(spark)}/quantiles-{uuid.uuid4().hex}",
    )
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        dealt.groupBy(*groups, "_slice")
        .agg(F.sum("_n").alias("_in_slice"))
        .withColumn("_before", F.coalesce(F.sum("_in_slice").over(earlier), F.lit(0)))
        .withColumn("_total", F.sum("_in_slice").over(Window.partitionBy(*groups)))
    )
    # NULL is a group of its own.
    keys = [*groups, "_slice"]
    slices = slices.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same_slice = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    placed = dealt.join(slices, reduce(and_, same_slice), "inner")
    up_to = Window.partitionBy(*groups, "_slice").orderBy(value)
    placed = placed.withColumn("_end", F.col("_before") + F.sum("_n").over(up_to))
    first, last = F.col("_end") - F.col("_n"), F.col("_end") - 1

    def at(position):
        return F.max(F.when(position.between(first, last), F.col(value)))

    ends, results = [], []
    for name, p in quantiles.items():
        position = F.lit(p) * (F.col("_total") - 1)
        ends += [
            at(F.floor(position)).alias(f"_{name}_low"),
            at(F.ceil(position)).alias(f"_{name}_high"),
            F.max(position - F.floor(position)).alias(f"_{name}_part"),
        ]
        low, high, part = (F.col(f"_{name}_{c}") for c in ("low", "high", "part"))
        results.append((low * (1 - part) + high * part).alias(name))
    return placed.groupBy(*groups).agg(*ends).select(*groups, *results)
