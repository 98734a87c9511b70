"""Stored tables of the newest version of every record, kept up drop by drop.

A current table lies in buckets of its key.  New drops are merged once: only the
buckets with one of their keys are written anew, and the drops are noted as merged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.operators.history import latest_versions, merge_drop
from creditflow.sources.catalog import (
    Warehouse,
    checkpoint_table,
    create_database,
    create_external_table,
    replace_partitions,
    replace_table,
)
from creditflow.sources.landing import Landing

#: Choose so many that a bucket is written by one task with ease; a table keeps its number.
BUCKETS = 16


def merge_drops(spark: SparkSession, wh: Warehouse, name: str, rows: DataFrame, key: str, buckets: int = BUCKETS) -> DataFrame:
    """Merge the drops of ``rows (key, load_date, ...)`` that the current table ``name`` lacks into it.

    Without new drops nothing is written.  A run that stops in between merges its
    drops again next time, which changes nothing in buckets already written.
    """
    table, merged = wh.work(name), wh.work(f"{name}_drops")
    create_database(spark, wh.work_db, f"{wh.root}/work")
    bucketed = rows.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    create_external_table(spark, table, bucketed.schema, wh.work_path(name), ("bucket",))
    known = spark.table(merged) if spark.catalog.tableExists(merged.replace("`", "")) else spark.createDataFrame([], "load_date date")
    days = rows.select("load_date").distinct()
    # One entry per drop day.
    new = [r[0] for r in days.join(known, "load_date", "left_anti").collect()]
    if new:
        drops = latest_versions(bucketed.where(F.col("load_date").isin(new)), key)
        drops = checkpoint_table(drops, f"{wh.root}/staging/{name}/{uuid.uuid4().hex}")
        touched = [r[0] for r in drops.select("bucket").distinct().collect()]
        current = spark.table(table).where(F.col("bucket").isin(touched)).select(*bucketed.columns)
        replace_partitions(spark, table, merge_drop(current, drops, key), f"{wh.root}/work/{name}-merges/{uuid.uuid4().hex}", "bucket", touched)
        noted = known.union(spark.createDataFrame([(d,) for d in new], "load_date date"))
        replace_table(spark, merged, noted.coalesce(1), f"{wh.root}/work/{name}-drops/{uuid.uuid4().hex}")
    return spark.table(table).select(*rows.columns)


def loan_current_state(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Latest delivered version of every loan."""
    wh = warehouse or Warehouse.scratch(spark, "current")
    return merge_drops(spark, wh, "loans_current", Landing(spark, data_dir).raw("loan_details"), "loan_id")


def customer_current_state(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Latest delivered record of every customer."""
    wh = warehouse or Warehouse.scratch(spark, "current")
    return merge_drops(spark, wh, "customers_current", Landing(spark, data_dir).raw("loan_customer_data"), "cust_id")
