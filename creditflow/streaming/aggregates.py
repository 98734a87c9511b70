"""Stateful streaming aggregates over landed drops.

All state lives in Spark's state store under the query checkpoint, so a
restart resumes from the last committed batch without double counting.
Results that are re-emitted whole (complete mode) are published by swapping a
catalog table to a freshly written folder, so readers never see a partial
result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.sources.catalog import replace_table


def ledger_status(ledger: DataFrame) -> DataFrame:
    """Current status per (run_date, notebook_name).

    ``completed`` wins if any row of the pair says so (a successful retry);
    otherwise the greatest status text.  The max of (is-completed, status)
    expresses both in one aggregate whose state is one row per pair.
    """
    best = F.max(F.struct((F.col("status") == "completed").alias("done"), F.col("status").alias("status")))
    return ledger.groupBy("run_date", "notebook_name").agg(best.alias("_b")).select(
        "run_date", "notebook_name", F.col("_b.status").alias("status")
    )


def drop_funding(investors: DataFrame) -> DataFrame:
    """Rows and funded amount per drop day (state: one row per day)."""
    return investors.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("shares"), F.sum("loan_funded_amt").alias("funded_total")
    )


def drop_investors(investors: DataFrame, retention: str | None = None) -> DataFrame:
    """Exact distinct investors per drop day.

    Deduplicating (day, investor) first keeps the state spread over the
    cluster by pair; the per-day count on top is one small row per day.

    Without ``retention`` every pair seen stays in state.  When drops arrive in
    day order, ``retention`` (e.g. ``"3 days"``) sets a watermark on the drop
    day so pairs of days older than that are evicted; a drop arriving later
    than the retention would then be ignored, so only set it for ordered feeds.
    """
    rows = investors.where(F.col("investor_id").isNotNull())
    if retention is None:
        dedup = rows.dropDuplicates(["load_date", "investor_id"])
    else:
        day = F.col("load_date").cast("timestamp")
        dedup = (
            rows.withColumn("_day_ts", day)
            .withWatermark("_day_ts", retention)
            .dropDuplicates(["_day_ts", "investor_id"])
        )
    return dedup.groupBy("load_date").agg(F.count(F.lit(1)).alias("investors"))


def weekly_payment_windows(payments: DataFrame, watermark: str = "14 days", width: str = "7 days") -> DataFrame:
    """Payments per week of last payment date; rows older than the watermark are dropped.

    The event time is the last payment date.  A week is emitted once the
    watermark (latest payment date seen minus ``watermark``) passes its end.
    """
    events = payments.where(F.col("last_pymnt_d").isNotNull()).withColumn(
        "event_time", F.col("last_pymnt_d").cast("timestamp")
    )
    return (
        events.withWatermark("event_time", watermark)
        .groupBy(F.window("event_time", width))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("last_pymnt_amnt").cast("double").alias("amount"))
        .select(
            F.col("window.start").cast("date").alias("week_start"),
            F.col("window.end").cast("date").alias("week_end"),
            "payments",
            "amount",
        )
    )


def run_complete_to_table(
    spark: SparkSession,
    result: DataFrame,
    table: str,
    root: str,
    checkpoint: str,
    name: str,
) -> None:
    """Run a complete-mode aggregate until the landed input is consumed.

    Every batch's full result is written to a new folder and the table is
    switched to it in one catalog update.  A batch replayed after a failure
    writes a folder of its own, so the replay never collides with a partial
    earlier attempt.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(spark, table, batch, f"{root}/epoch-{batch_id:08d}-{uuid.uuid4().hex[:8]}")

    q = (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def run_append_to_folder(result: DataFrame, sink: str, checkpoint: str, name: str) -> None:
    """Run an append-mode (watermarked) aggregate into a Parquet folder."""
    q = (
        result.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start(sink)
    )
    q.awaitTermination()

