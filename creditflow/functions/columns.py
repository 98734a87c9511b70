"""Column expressions shared by the cleaners, summaries and reports.

Every function returns a ``Column`` built from Spark built-ins so it stays
inside whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Rows that one task compares when it looks for copies.
TASK_ROWS = 250_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex SHA-256 of the parts joined with no separator.

    Parts are cast to text the way Spark casts numbers (``5000.0``); any NULL
    part makes the key NULL.  Parts are not delimited, so ``("ab", "c")`` and
    ``("a", "bc")`` share a key: keys are identifiers, never proof of
    uniqueness.
    """
    return F.sha2(F.concat(*[_col(c).cast("string") for c in cols]), 256)


def nullify_literal(df: DataFrame, token: str = "null") -> DataFrame:
    """Turn string values equal to ``token`` (case-sensitive, whole value) into NULL.

    Only string columns are touched; ``'NULL'`` or ``' null'`` stay as they are.
    """
    return df.withColumns(
        {
            f.name: F.nullif(F.col(f.name), F.lit(token))
            for f in df.schema.fields
            if isinstance(f.dataType, T.StringType)
        }
    )


def digits_to_int(c: str | Column) -> Column:
    """Read a free-text length such as ``'10+ years'`` as one integer.

    Every non-digit becomes a space; the trimmed rest must be a single integer,
    otherwise NULL: ``'< 1 year'`` gives 1, ``'1-2 years'`` and ``'n/a'`` NULL.
    """
    return F.trim(F.regexp_replace(_col(c), "[^0-9]", " ")).try_cast("int")


def strip_tokens(df: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Delete every match of a regex per column, with no trim or cast."""
    return df.withColumns({c: F.regexp_replace(F.col(c), p, "") for c, p in patterns.items()})


def rate_value(c: str | Column) -> Column:
    """Interest text such as ``' 13.56% '`` read as the number 13.56, else NULL."""
    return F.trim(F.regexp_replace(_col(c), "%", "")).try_cast("double")


def term_months(c: str | Column) -> Column:
    """The digits of a term such as ``'36 months'`` read as an integer, else NULL."""
    return F.nullif(F.regexp_replace(_col(c), "[^0-9]", ""), F.lit("")).try_cast("int")


def is_premium(c: str | Column = "premium_status") -> Column:
    """A customer row is premium when its flag is exactly ``'TRUE'``."""
    return _col(c) == F.lit("TRUE")


#: Age bands of the customer summaries, as (low, high, label); any other age,
#: NULL or under 18 included, is a senior.
AGE_BANDS = ((18, 25, "Youngsters"), (26, 35, "Working class"), (36, 45, "Middle Age"))
SENIOR_LABEL = "Senior Citizens"


def age_range(c: str | Column = "age") -> Column:
    """Label an age with its customer band."""
    expr = None
    for lo, hi, label in AGE_BANDS:
        cond = _col(c).between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(SENIOR_LABEL)


def file_name(path: str | Column) -> Column:
    """The text after the last ``/`` of a path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def utc_date(ts: str | Column, dtype: T.DataType) -> Column:
    """Calendar date of a timestamp, taken in UTC whatever the session time zone.

    A ``timestamp_ntz`` already holds UTC wall-clock time; a session-zoned
    ``timestamp`` is shifted to UTC first.
    """
    c = _col(ts)
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_date(c)
    return F.to_date(F.to_utc_timestamp(c, F.current_timezone()))


def distinct_rows_ignoring(df: DataFrame, ignore: str = "load_date", cluster_by: tuple[str, ...] = ()) -> DataFrame:
    """Drop re-sent copies: rows identical in every column except ``ignore``.

    The rows are hash-partitioned on ``cluster_by`` (default: all columns) first; a
    later aggregation grouping by a superset of them then needs no shuffle of
    its own.  Choose columns that spread a hot key (e.g. investor and loan).  There are
    more partitions for more rows, so a task's memory doesn't grow with the table.
    """
    rest = df.drop(ignore)
    parts = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // TASK_ROWS + 1)
    return rest.repartition(parts, *(cluster_by or rest.columns)).dropDuplicates()
