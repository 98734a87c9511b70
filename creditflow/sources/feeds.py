"""Reading raw feeds with their fixed, typed schemas.

Raw feeds bind **by position**: header names are ignored and every column is
cast to the type the feed declares.  Delimited files are read as text in one
dialect; Parquet drops are conformed the same way, so both land on identical rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditflow.feeds import FeedSpec
from creditflow.functions.columns import surrogate_key

#: Column with the whole text of a row that has more or fewer fields than its feed.
RECORD = "_record"

#: How every reader takes text drops: quoted values may hold quotes (doubled), commas
#: and line breaks, and outer spaces stay.
CSV_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "columnNameOfCorruptRecord": RECORD,
}

#: A comma and the field behind it, in that dialect.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def conform(df: DataFrame, spec: FeedSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bind the first columns of ``df`` to the feed's schema by position.

    Columns named in ``keep`` (such as ``load_date``) are carried along after
    the feed columns; any other extra column is dropped.  A value that is not of
    its column's type becomes NULL.
    """
    src = [c for c in df.columns if c not in keep][: len(spec.columns)]
    exprs = [f"TRY_CAST({_q(s)} AS {t}) AS {_q(n)}" for s, (n, t, _) in zip(src, spec.columns)]
    exprs += [f"CAST(NULL AS {t}) AS {_q(n)}" for n, t, _ in spec.columns[len(src):]]
    return df.selectExpr(*exprs, *[_q(k) for k in keep])


def read_feed(
    spark: SparkSession,
    path: str | list[str],
    spec: FeedSpec,
    fmt: str = "csv",
    header: bool = True,
    sep: str = ",",
) -> DataFrame:
    """Typed scan of one feed's drops.

    Text files follow :data:`CSV_DIALECT`: empty fields are NULL, short rows are
    padded with NULL and extra fields dropped; the literal text ``null`` stays text
    and surrounding spaces are kept.
    """
    if fmt == "csv":
        return conform(read_text_drops(spark, path, spec, {"header": str(header).lower(), "sep": sep}), spec)
    return conform(spark.read.format(fmt).load(path), spec)


def landed_rows(table: DataFrame, spec: FeedSpec) -> DataFrame:
    """All rows of a landed feed table that carries its drop day in ``load_date``."""
    return conform(table, spec, keep=("load_date",))


def landed_day(table: DataFrame, spec: FeedSpec, day: dt.date) -> DataFrame:
    """One drop of a landed feed table, raw columns only.

    The day filter is pushed into the Parquet scan; on a table partitioned by
    ``load_date`` it prunes to a single folder.
    """
    return conform(table.where(F.col("load_date") == F.lit(day)), spec, keep=("load_date",)).drop("load_date")


def text_schema(spec: FeedSpec) -> T.StructType:
    """A feed's columns as text, and the whole text of rows with more or fewer fields."""
    return T.StructType([T.StructField(n, T.StringType()) for n in (*spec.raw_names, RECORD)])


def text_values(rows: DataFrame, spec: FeedSpec, *extra: Column) -> DataFrame:
    """Rows read with :func:`text_schema`, empty values as NULL, plus the columns ``extra``."""
    return rows.select(*(F.nullif(F.col(n), F.lit("")).alias(n) for n in spec.raw_names), RECORD, *extra)


def read_text_drops(
    spark: SparkSession, paths: str | list[str], spec: FeedSpec, options: dict[str, str] | None = None, **extra: Column
) -> DataFrame:
    """The rows of CSV drops with every value as text, plus the columns ``extra``.

    Nothing is rejected: types are left to :func:`conform`, and what it can't keep
    to :func:`rescued_fields`.
    """
    drops = spark.read.schema(text_schema(spec)).options(**(CSV_DIALECT | (options or {}))).csv(paths)
    return text_values(drops, spec, *(column.alias(name) for name, column in extra.items()))


def doubtful(spec: FeedSpec) -> Column:
    """Whether a row of :func:`read_text_drops` may have :func:`rescued_fields`: it has an unfit value, or more or fewer fields than its feed."""
    unfit = (F.col(n).isNotNull() & F.col(n).try_cast(t).isNull() for n, t, _ in spec.columns if t != "string")
    return reduce(or_, unfit, F.col(RECORD).isNotNull())


def rescued_fields(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every field of ``rows (..., run_date)`` that the feed's typed columns can't hold.

    ``rows`` come from :func:`read_text_drops`.  A field is kept with its original
    text if it is no value of its column's type, and as column ``_extra`` if it stands
    behind the last column.  ``<key_name>`` is the surrogate key of its row in the work
    table and ``record`` the row's text as JSON; either leads back to the row.
    """
    kept = lambda column, value: F.struct(column.alias("column_name"), value.alias("value"))
    unfit = [
        F.when(F.col(n).isNotNull() & F.col(n).try_cast(t).isNull(), kept(F.lit(n), F.col(n)))
        for n, t, _ in spec.columns
        if t != "string"
    ]
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col(RECORD)), F.lit(FIELD), 1)
    surplus = F.slice(fields, len(spec.columns) + 1, F.greatest(F.size(fields) - len(spec.columns), F.lit(0)))
    plain = lambda f: F.when(f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)
    surplus = F.when(F.col(RECORD).isNotNull(), F.transform(F.filter(surplus, lambda f: f != ""), lambda f: kept(F.lit("_extra"), plain(f))))
    every = F.concat(F.filter(F.array(*unfit), lambda f: f.isNotNull()), F.coalesce(surplus, F.array()))
    found = rows.withColumns({"_rescued": every, "_text": F.to_json(F.struct(*spec.raw_names))}).where(F.size("_rescued") > 0)
    typed = conform(found, spec, keep=("run_date", "_rescued", "_text"))
    return typed.select(
        surrogate_key(*spec.key_cols).alias(spec.key_name),
        *([F.col("mem_id").alias("member_id")] if "mem_id" in spec.raw_names else []),
        F.col("_text").alias("record"),
        F.explode("_rescued").alias("field"),
        "run_date",
    ).select("*", "field.*").drop("field")
