"""Relational database access through Spark's JDBC source.

Connection options (url, driver, user, password, ...) always come from the
caller; nothing here names a server or holds a credential.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_query(
    spark: SparkSession,
    url: str,
    query: str | None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the result of a query executed by the database.

    For large tables give no ``query`` but ``dbtable`` with ``partitionColumn``,
    ``lowerBound``, ``upperBound`` and ``numPartitions`` in ``options`` so the
    read is split across tasks.
    """
    if (query is None) == ("dbtable" not in (options or {})):
        raise ValueError("name either a query or a dbtable")
    reader = spark.read.format("jdbc").option("url", url).options(**dict(options or {}))
    return (reader if query is None else reader.option("query", query)).load()


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    options: Mapping[str, str] | None = None,
) -> None:
    """Append the rows of ``df`` to a database table (created if absent).

    Each task opens its own connection and commits its batch; ``numPartitions``
    in ``options`` caps the number of concurrent connections.
    """
    df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table).options(
        **dict(options or {})
    ).save()
