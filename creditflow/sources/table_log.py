"""The warehouse's own record of where its tables lie.

Spark's default catalog forgets all tables when the process ends.  So every change
of a table's location is also written to a small file below its database's folder,
and a catalog that doesn't know the database yet is filled from these files.  They
hold one entry per load, not data.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

FOLDER = "_tables"

_ENTRY = "at long, name string, columns string, by string, location string, partitions map<string, string>"


def split_name(name: str) -> tuple[str, str]:
    """Database and table of a qualified name."""
    database, table = name.replace("`", "").split(".")
    return database, table


def record(spark: SparkSession, name: str, by: str | None = None, partitions: dict[str, str] | None = None) -> None:
    """Note the table's present location and columns, and the folders of some of its partitions."""
    database, table = split_name(name)
    described = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect() if r["col_name"] == "Location"}
    entry = {
        "at": time.time_ns(),
        "name": table,
        "columns": ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.table(name).schema.fields),
        "by": by,
        "location": described["Location"],
        "partitions": partitions or {},
    }
    files = spark._jvm.org.apache.hadoop.fs
    path = files.Path(f"{spark.catalog.getDatabase(database).locationUri}/{FOLDER}/{entry['at']}-{uuid.uuid4().hex}.json")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, False)
    try:
        out.write(bytearray(json.dumps(entry).encode()))
    finally:
        out.close()


def restore(spark: SparkSession, database: str) -> list[str]:
    """Declare every recorded table of a database that the catalog doesn't know; returns their names."""
    try:
        entries = spark.read.schema(_ENTRY).json(f"{spark.catalog.getDatabase(database).locationUri}/{FOLDER}").collect()
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return []
        raise
    newest, folders = {}, {}
    # An entry that a stopped process left half written has no time.
    for entry in sorted((e for e in entries if e["at"]), key=lambda e: e["at"]):
        newest[entry["name"]] = entry
        folders.setdefault(entry["name"], {}).update(entry["partitions"])
    for table, entry in newest.items():
        name = f"`{database}`.`{table}`"
        by = f" PARTITIONED BY (`{entry['by']}`)" if entry["by"] else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({entry['columns']}) USING PARQUET{by} LOCATION '{entry['location']}'")
        if folders[table]:
            added = " ".join(f"PARTITION (`{entry['by']}` = '{v}') LOCATION '{path}'" for v, path in folders[table].items())
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {added}")
    return sorted(newest)
