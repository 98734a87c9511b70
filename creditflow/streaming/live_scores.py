"""Scores that follow the drops of the scored feeds as they stream in.

Two tables lie in buckets of the member: ``score_records`` holds the newest version of
every record of the five feeds, ``live_scores`` one row per scored member.  A batch is
merged into the records, then the members with new rows are scored anew from them.  Both
steps give the same tables when they are repeated, so a batch that was stopped halfway
is taken again, and neither the order of the feeds nor the size of batches matters.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditflow.feeds import FEEDS, SCORED_FEEDS
from creditflow.functions.scorecard import DEFAULT_CARD, Scorecard
from creditflow.operators import counted_scores as counted
from creditflow.operators.cleaning import clean_feed
from creditflow.operators.snapshot import Snapshot
from creditflow.plans.scoring import RECORDS
from creditflow.sources.catalog import (
    Warehouse,
    checkpoint_table,
    create_database,
    create_external_table,
    replace_partitions,
    switch_partitions,
    write_partitions,
)

#: Choose so many that a bucket is written by one task with ease; tables keep their number.
BUCKETS = 16

_SCORES = "member_id string, last_scored date, loan_score double, loan_final_grade string, documented_grade string, bucket int"


def drop_schema(feed: str) -> T.StructType:
    """Columns of a feed's drops with their day; any may be NULL."""
    columns = [T.StructField(f.name, f.dataType) for f in FEEDS[feed].raw_schema.fields]
    return T.StructType([*columns, T.StructField("load_date", T.DateType())])


def feed_records(rows: DataFrame, feed: str) -> DataFrame:
    """Rows of a feed as records: whose they are, which record of the member's, and the row itself.

    The row lies in the column of its feed; those of the other feeds are NULL.
    """
    whole = F.struct(*drop_schema(feed).names)
    return rows.where("mem_id IS NOT NULL").select(
        F.lit(feed).alias("feed"),
        "mem_id",
        F.array(*RECORDS[feed]).alias("record"),
        "load_date",
        F.sha2(F.to_json(whole), 256).alias("digest"),
        *[(whole if f == feed else F.lit(None)).cast(drop_schema(f)).alias(f) for f in SCORED_FEEDS],
    )


def _newest(records: DataFrame) -> DataFrame:
    """All distinct rows that carry the latest day of their record.

    The rows lie sorted by bucket, feed and member, so they are shuffled once and each task
    writes few buckets; the records of a member with very many are divided among tasks.
    Scoring reads one feed at a time and skips the stretches of the others.
    """
    key = ["bucket", "feed", "mem_id", "record"]
    versions = Window.partitionBy(*key).orderBy(F.desc("load_date"), "digest")
    ranked = records.repartitionByRange(*key).withColumns(
        {"latest": F.first("load_date").over(versions), "previous": F.lag("digest").over(versions)}
    )
    newest = F.col("load_date").eqNullSafe(F.col("latest")) & ~F.col("digest").eqNullSafe(F.col("previous"))
    return ranked.where(newest).select(*records.columns)


def score_members(records: DataFrame, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Mean score and grades of every member, and the day of its latest row.

    Members without a customer, a payment or a credit-history record have no row.
    """
    rows = {f: records.where(F.col("feed") == f).select(f"{f}.*") for f in SCORED_FEEDS}
    clean = {f: clean_feed(r, FEEDS[f], F.col("load_date")) for f, r in rows.items()}
    snap = Snapshot(
        payments=clean["loan_payment"],
        customers=clean["loan_customer_data"],
        defaulters=clean["loan_defaulters"],
        loans=clean["loan_details"],
        accounts=clean["account_details"],
    )
    latest = records.groupBy(F.col("mem_id").alias("member_id")).agg(F.max("load_date").alias("last_scored"))
    return counted.mean_member_scores(counted.counted_scores(snap, card), card).join(latest, "member_id")


class LiveScores:
    """The stored records and scores of a warehouse."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse, card: Scorecard = DEFAULT_CARD, buckets: int = BUCKETS):
        self.spark, self.wh, self.card, self.buckets = spark, warehouse, card, buckets
        self.records, self.scores = warehouse.work("score_records"), warehouse.cooked("live_scores")
        create_database(spark, warehouse.work_db, f"{warehouse.root}/work")
        create_database(spark, warehouse.cooked_db, f"{warehouse.root}/cooked")

    def take_in(self, records: DataFrame) -> None:
        """Merge new :func:`feed_records` and score their members anew; known or outdated ones change nothing."""
        bucket = F.pmod(F.xxhash64("mem_id"), F.lit(self.buckets)).cast("int")
        # Written once: the batch is read several times below, by this session with its own settings.
        staged = f"{self.wh.root}/staging/scores/{uuid.uuid4().hex}"
        records.withColumn("bucket", bucket).write.parquet(staged)
        arrived = self.spark.read.parquet(staged)
        create_external_table(self.spark, self.records, arrived.schema, self.wh.work_path("score_records"), ("bucket",))
        create_external_table(
            self.spark, self.scores, T.StructType.fromDDL(_SCORES), self.wh.cooked_path("live_scores"), ("bucket",)
        )
        known = self.spark.table(self.records).select(*arrived.columns)
        record = ["bucket", "feed", "mem_id", "record"]
        latest = known.groupBy(*record).agg(F.max("load_date").alias("latest"))
        # Only what tells rows apart is compared; the rows themselves are merged once, below.
        new = (
            arrived.select(*record, "load_date", "digest")
            .join(known.select("bucket", "feed", "digest"), ["bucket", "feed", "digest"], "left_anti")
            .join(latest, record, "left")
            .where("latest IS NULL OR load_date >= latest")
        )
        members = checkpoint_table(new.select("bucket", "mem_id").distinct(), f"{self.wh.root}/staging/members/{uuid.uuid4().hex}")
        touched = [r[0] for r in members.select("bucket").distinct().collect()]
        if not touched:
            return
        in_touched = F.col("bucket").isin(touched)
        path = self._path("work/score_records")
        merged = _newest(known.unionByName(arrived).where(in_touched))
        stored = write_partitions(merged, path, "bucket")
        scores = score_members(stored.join(members, ["bucket", "mem_id"], "left_semi"), self.card)
        scores = scores.withColumn("bucket", F.pmod(F.xxhash64("member_id"), F.lit(self.buckets)).cast("int"))
        others = self.spark.table(self.scores).where(in_touched)
        others = others.join(members.select("bucket", F.col("mem_id").alias("member_id")), ["bucket", "member_id"], "left_anti")
        # Scores first: after a stop in between, the batch's rows still count as new.
        replace_partitions(self.spark, self.scores, others.unionByName(scores), self._path("cooked/live_scores"), "bucket", touched)
        switch_partitions(self.spark, self.records, stored, path, "bucket", touched)

    def _path(self, table: str) -> str:
        return f"{self.wh.root}/{table}-merges/{uuid.uuid4().hex}"

    def table(self) -> DataFrame:
        """The current score and grades of every scored member."""
        if not self.spark.catalog.tableExists(self.scores.replace("`", "")):
            return self.spark.createDataFrame([], _SCORES).drop("bucket")
        return self.spark.table(self.scores).drop("bucket")


def run_live_scores(spark: SparkSession, folder: str, live: LiveScores, checkpoint: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Take in all drops below ``<folder>/<feed>/load_date=<day>/`` that earlier runs have not, and return the scores.

    The feeds are one stream with one checkpoint.  A batch takes up to
    ``max_files_per_trigger`` files of each feed.
    """

    def drops(feed: str) -> DataFrame:
        reader = spark.readStream.schema(drop_schema(feed)).option("maxFilesPerTrigger", max_files_per_trigger)
        return feed_records(reader.parquet(f"{folder}/{feed}"), feed)

    stream = reduce(DataFrame.unionByName, map(drops, SCORED_FEEDS))
    query = (
        stream.writeStream.foreachBatch(lambda batch, _: live.take_in(batch))
        .option("checkpointLocation", checkpoint)
        .queryName("live_scores")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return live.table()
