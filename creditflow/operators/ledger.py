"""Load bookkeeping: which feed files arrived, which still need loading.

The landing listing (path, modification_time, length) and the run ledger
(run_date, notebook_name, status) are both tables, so "what is pending" is a
join rather than a per-file lookup loop on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.feeds import FEEDS
from creditflow.functions.columns import file_name, utc_date

#: Feed names a landed file may carry (its file name without ``.csv``).
FEED_NAMES = tuple(FEEDS)
COMPLETED = "completed"
FAILED = "failed"
LEDGER_KEYS = ("run_date", "notebook_name")


def _named(listing: DataFrame) -> DataFrame:
    name = file_name("path")
    return listing.select(
        "path",
        "length",
        utc_date("modification_time", listing.schema["modification_time"].dataType).alias("run_date"),
        name.alias("name"),
    )


def arrivals(listing: DataFrame) -> DataFrame:
    """Landed ``.csv`` files (suffix in any case) with their UTC day and feed name.

    The feed is the file name without its last four characters, case kept.
    """
    named = _named(listing).where(F.lower(F.col("name")).endswith(".csv"))
    return named.select(
        "path",
        "length",
        "run_date",
        F.col("name").substr(F.lit(1), F.length("name") - 4).alias("feed"),
    )


def arrival_pairs(listing: DataFrame) -> DataFrame:
    """Distinct (run_date, feed) pairs that arrived."""
    return arrivals(listing).select("run_date", "feed").distinct()


def feed_status(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Status of every arrived pair from the ledger; NULL if it never ran.

    A pair with several ledger rows yields one row per ledger row.
    """
    pairs = arrival_pairs(listing)
    led = ledger.select(
        F.col("run_date").alias("l_date"), F.col("notebook_name").alias("l_feed"), "status"
    )
    return pairs.join(
        led, (pairs["run_date"] == led["l_date"]) & (pairs["feed"] == led["l_feed"]), "left"
    ).select("run_date", "feed", "status")


def completed_pairs(ledger: DataFrame) -> DataFrame:
    return (
        ledger.where(F.col("status") == COMPLETED)
        .select("run_date", F.col("notebook_name").alias("feed"))
        .distinct()
    )


def pending_feeds(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Arrived pairs with no ``completed`` ledger row; failed ones are pending again."""
    return arrival_pairs(listing).join(completed_pairs(ledger), ["run_date", "feed"], "left_anti")


def upsert_ledger(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace ledger rows by (run_date, notebook_name) with ``updates``.

    Rows of other pairs are kept unchanged, repeats included.  Applying the
    same updates twice gives the same ledger.
    """
    upd = updates.select("run_date", "notebook_name", "status")
    keys = upd.select(*LEDGER_KEYS).distinct()
    kept = ledger.select("run_date", "notebook_name", "status").join(
        keys, [ledger[k].eqNullSafe(keys[k]) for k in LEDGER_KEYS], "left_anti"
    )
    return kept.unionByName(upd)


def completion_updates(pending: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Ledger rows recording ``status`` for pending (run_date, feed) pairs."""
    return pending.select("run_date", F.col("feed").alias("notebook_name"), F.lit(status).alias("status"))


def feed_arrival_audit(listing: DataFrame, feeds: tuple[str, ...] = FEED_NAMES) -> DataFrame:
    """Accept or reject every landed file, with the first failing reason.

    Reasons in order: ``not_csv``, ``unknown_feed``, ``empty``; otherwise
    ``accepted``.  ``late`` flags files modified after the day in their folder.
    """
    named = _named(listing)
    name = F.col("name")
    stem = name.substr(F.lit(1), F.length(name) - 4)
    verdict = (
        F.when(~F.lower(name).endswith(".csv"), "not_csv")
        .when(~stem.isin(*feeds), "unknown_feed")
        .when(F.col("length") == 0, "empty")
        .otherwise("accepted")
    )
    folder_day = F.nullif(F.regexp_extract("path", r"(?:^|/)(\d{4}-\d{2}-\d{2})(?:/|$)", 1), F.lit(""))
    late = F.coalesce(F.col("run_date") > folder_day.try_cast("date"), F.lit(False))
    return named.select("path", "run_date", verdict.alias("verdict"), late.alias("late"))


def missing_feed_days(listing: DataFrame, ledger: DataFrame, feeds: tuple[str, ...] = FEED_NAMES) -> DataFrame:
    """Unbroken runs of days on which a feed was not completed, with the reason.

    The calendar reaches from the first to the last day of any arrival or ledger
    row, so feeds that never arrived are listed too.  A day is ``not_loaded`` if the
    feed arrived or was tried, else ``not_arrived``.
    """
    arrived = arrival_pairs(listing).select("run_date", "feed", F.lit(False).alias("completed"))
    tried = ledger.select("run_date", F.col("notebook_name").alias("feed"), (F.col("status") == COMPLETED).alias("completed"))
    seen = arrived.unionByName(tried).groupBy("run_date", "feed").agg(F.bool_or("completed").alias("completed"))
    calendar = seen.agg(F.min("run_date").alias("first"), F.max("run_date").alias("last")).where("first IS NOT NULL")
    grid = calendar.select(F.explode(F.sequence("first", "last")).alias("run_date")).select(
        "run_date", F.explode(F.array(*map(F.lit, feeds))).alias("feed")
    )
    reason = F.when(F.col("completed").isNull(), "not_arrived").otherwise("not_loaded")
    missing = grid.join(seen, ["run_date", "feed"], "left").where("completed IS NOT TRUE").select("feed", "run_date", reason.alias("reason"))
    # Successive days of one reason lie equally far from their row numbers.
    number = F.row_number().over(Window.partitionBy("feed", "reason").orderBy("run_date"))
    return (
        missing.withColumn("run", F.date_sub("run_date", number))
        .groupBy("feed", "reason", "run")
        .agg(F.min("run_date").alias("first_day"), F.max("run_date").alias("last_day"), F.count(F.lit(1)).cast("int").alias("days"))
        .select("feed", "first_day", "last_day", "days", "reason")
    )
