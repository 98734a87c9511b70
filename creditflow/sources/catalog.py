"""Work and published tables: where they live and how they are written.

A :class:`Warehouse` names a storage root and two catalog databases, ``work``
for cleaned, date-partitioned feeds and ``cooked`` for published results.  All
writes go through Spark's file commit protocol to new folders; then the catalog
is switched to them, and the switch is recorded in the warehouse itself
(:mod:`creditflow.sources.table_log`), so a later process finds the tables again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditflow.sources.table_log import record, restore

#: Rows that one task sorts when it writes them by partition.
SORTED_ROWS = 200_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Lineage cuts, streaming checkpoints and scratch tables go below it so they
    survive the loss of any executor.  Raises if the session names none.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for scratch data")
    return d.rstrip("/")


@dataclass(frozen=True)
class Warehouse:
    """Storage root plus the catalog databases of the work and published tables."""

    root: str
    work_db: str = "work"
    cooked_db: str = "cooked"

    @classmethod
    def scratch(cls, spark: SparkSession, label: str = "run") -> "Warehouse":
        """A fresh warehouse below the shared folder, with its own databases."""
        tag = uuid.uuid4().hex[:12]
        return cls(
            root=f"{shared_dir(spark)}/warehouse-{label}-{tag}",
            work_db=f"work_{tag}",
            cooked_db=f"cooked_{tag}",
        )

    def work_path(self, table: str) -> str:
        return f"{self.root}/work/{table}"

    def cooked_path(self, table: str) -> str:
        return f"{self.root}/cooked/{table}"

    def work(self, table: str) -> str:
        return f"`{self.work_db}`.`{table}`"

    def cooked(self, table: str) -> str:
        return f"`{self.cooked_db}`.`{table}`"


def _ddl(schema: T.StructType, exclude: tuple[str, ...] = ()) -> str:
    return ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name not in exclude
    )


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Declare a database if absent, with the tables that earlier processes recorded in its folder."""
    if spark.catalog.databaseExists(name):
        return
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{loc}")
    restore(spark, name)


def create_external_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    path: str,
    partition_by: tuple[str, ...] = ("run_date",),
) -> None:
    """Declare a Parquet table over ``path`` if it does not exist yet.

    Partition columns go last, as the catalog stores them.  Folders already
    present become visible only after :func:`recover_partitions`.
    """
    ordered = T.StructType(
        [f for f in schema.fields if f.name not in partition_by] + [schema[p] for p in partition_by]
    )
    cols = _ddl(ordered)
    part_clause = (
        f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING PARQUET{part_clause} LOCATION '{path}'"
    )


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Register partition folders written directly to storage (``MSCK REPAIR``).

    A table whose folder has not been written yet has nothing to register.
    """
    try:
        spark.catalog.recoverPartitions(name.replace("`", ""))
    except Exception as exc:
        if "FileNotFoundException" not in str(exc):
            raise


def brought_together(rows: DataFrame, by: str) -> DataFrame:
    """The rows of each partition ``by`` side by side, in tasks of about :data:`SORTED_ROWS` rows.

    Writing sorts a task's rows in memory.  A partition with more rows is shared out among
    several tasks, even if they all come from one file, so no task grows with the table.
    """
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // SORTED_ROWS + 1)
    placed = rows.withColumn("_place", F.monotonically_increasing_id())
    return placed.repartitionByRange(parts, by, "_place").drop("_place")


def write_partitioned(
    df: DataFrame,
    path: str,
    by: str | tuple[str, ...] = "run_date",
    mode: str = "append",
    max_records_per_file: int | None = None,
) -> None:
    """Write partitioned Parquet.

    ``mode="append"`` adds files; ``mode="replace"`` swaps only the partitions
    present in ``df`` (dynamic partition overwrite): the new files are staged
    and moved into place at job commit, so other days are never touched and a
    failed attempt leaves the previous files in place.
    """
    by = (by,) if isinstance(by, str) else tuple(by)
    w = df.write.format("parquet").partitionBy(*by)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    if mode == "replace":
        w = w.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        w = w.mode(mode)
    w.save(path)


def replace_partition(spark: SparkSession, name: str, df: DataFrame, path: str, by: str, value) -> None:
    """Make ``df`` the whole content of one partition of table ``name``.

    The rows go to the new folder ``path``; then the partition is pointed at it
    in one catalog update.  Readers see the old rows or the new ones, a failed
    write changes nothing, and a repeated one leaves the rows there once.
    """
    df.drop(by).write.parquet(path)
    partition = f"PARTITION (`{by}` = '{value}')"
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition} LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} {partition} SET LOCATION '{path}'")
    record(spark, name, by, {str(value): path})
    spark.catalog.refreshTable(name.replace("`", ""))


def stored_values(spark: SparkSession, name: str, by: str = "run_date") -> set[str]:
    """Values of a table's partition column, as text; read from the catalog alone."""
    rows = spark.sql(f"SHOW PARTITIONS {name}").collect()
    return {r[0].partition("=")[2] for r in rows if r[0].startswith(f"{by}=")}


def write_partitions(df: DataFrame, path: str, by: str) -> DataFrame:
    """Write the rows of ``df``, which lie together by ``by`` already, to the new folder ``path``; returns them read back."""
    df.write.partitionBy(by).option("compression", "zstd").parquet(f"{path}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/rows")


def switch_partitions(spark: SparkSession, name: str, written: DataFrame, path: str, by: str, values: list) -> None:
    """Point the partitions ``values`` of table ``name`` at the rows that :func:`write_partitions` has written.

    A stop before that changes nothing, and one in between leaves each partition either
    old or new.  A value without rows gets an empty partition, so it still counts as written.
    """
    known = stored_values(spark, name, by)
    written.drop(by).limit(0).write.parquet(f"{path}/none")
    # The folders that hold files tell which values have rows; the rows themselves are not read again.
    filled = {file.rpartition(f"/{by}=")[2].partition("/")[0] for file in written.inputFiles()}
    folders = {str(v): f"{path}/rows/{by}={v}" if str(v) in filled else f"{path}/none" for v in values}
    added = " ".join(f"PARTITION (`{by}` = '{v}') LOCATION '{f}'" for v, f in folders.items() if v not in known)
    if added:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {added}")
    for v in known & folders.keys():
        spark.sql(f"ALTER TABLE {name} PARTITION (`{by}` = '{v}') SET LOCATION '{folders[v]}'")
    record(spark, name, by, folders)
    spark.catalog.refreshTable(name.replace("`", ""))


def replace_partitions(
    spark: SparkSession, name: str, df: DataFrame, path: str, by: str, values: list, together: bool = False
) -> None:
    """Make the rows of ``df`` the whole content of the partitions ``values`` of table ``name``.

    One job writes all rows to the new folder ``path``, in few files per partition;
    then every partition is pointed at its own folder (:func:`switch_partitions`).
    Rows that lie ``together`` by partition already are not shuffled for that.
    """
    rows = df.where(F.col(by).isin(*values))
    rows = rows if together else rows.hint("rebalance", F.col(by))
    switch_partitions(spark, name, write_partitions(rows, path, by), path, by, values)


def write_and_register(
    df: DataFrame,
    name: str,
    path: str,
    by: str | tuple[str, ...] = "run_date",
    fmt: str = "parquet",
) -> None:
    """Append partitioned data and register the path as a table of that name."""
    by = (by,) if isinstance(by, str) else tuple(by)
    (
        df.write.format(fmt)
        .mode("append")
        .partitionBy(*by)
        .option("path", path)
        .saveAsTable(name.replace("`", ""))
    )


def publish_table(df: DataFrame, name: str, path: str, mode: str = "overwrite") -> DataFrame:
    """Store a result as an external Parquet table and return it read back.

    ``mode="overwrite"`` gives the table fresh content on every run: the
    result is written to a new version folder below ``path`` and the table is
    switched to it in one catalog update, so readers never see a partial
    result and no earlier file is deleted.  ``mode="ignore"`` keeps a table
    that already exists.
    """
    spark = df.sparkSession
    if mode == "ignore" and spark.catalog.tableExists(name.replace("`", "")):
        return spark.table(name)
    return replace_table(spark, name, df, f"{path.rstrip('/')}/version-{uuid.uuid4().hex}")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Every partition of a catalog table."""
    return spark.table(name)


def read_snapshot(spark: SparkSession, name: str, run_date) -> DataFrame:
    """One load date of a work table; the filter prunes to one partition."""
    return spark.table(name).where(F.col("run_date") == F.lit(run_date))


def query_views(spark: SparkSession, sql: str, views: dict[str, DataFrame], params: dict | None = None) -> DataFrame:
    """Run parameterised SQL over named DataFrames.

    Values are bound as SQL parameters (``:name``), never spliced into text.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=params or {})


def checkpoint_table(df: DataFrame, path: str) -> DataFrame:
    """Cut a long lineage by writing ``df`` to shared storage and reading it back.

    Survives executor loss, unlike a local checkpoint.  ``path`` must be a
    new folder; nothing existing is replaced.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_table(spark: SparkSession, name: str, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder ``path`` and point table ``name`` at it.

    The switch is one catalog update, so readers see the old content or the
    new one, never a partly written folder; the new folder never overlaps the
    files ``df`` may have been computed from.
    """
    df.write.parquet(path)
    bare = name.replace("`", "")
    if spark.catalog.tableExists(bare):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(bare)
    else:
        cols = _ddl(df.schema)
        spark.sql(f"CREATE TABLE {name} ({cols}) USING PARQUET LOCATION '{path}'")
    record(spark, name)
    return spark.table(name)
