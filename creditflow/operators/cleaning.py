"""Feed cleaners: raw typed rows to work-table rows.

A cleaner keeps every row (no filter, no dedup) and is a single projection, so
it runs inside one scan stage with no shuffle.  Per feed, in order:

* strip unit tokens (loans), parse employment length (accounts);
* hash the surrogate key from the raw text, so the literal ``null`` is hashed
  as text;
* turn the literal text ``null`` into NULL (loans, defaulters, payments);
* rename to clean names and stamp ``run_date``.
"""

from __future__ import annotations

import datetime as dt
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.feeds import ACCOUNTS, CUSTOMERS, DEFAULTERS, INVESTORS, LOANS, PAYMENTS, FeedSpec


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@lru_cache(maxsize=None)
def clean_sql(spec: FeedSpec) -> tuple[str, ...]:
    """The cleaner's projection as SQL expressions, ``run_date`` left to the caller.

    Equivalent to :func:`surrogate_key`, :func:`strip_tokens`,
    :func:`digits_to_int` and :func:`nullify_literal` applied in that order;
    built once per feed and passed to Spark in a single call.
    """
    parts = ", ".join(f"CAST({_q(c)} AS STRING)" for c in spec.key_cols)
    exprs = [f"sha2(concat({parts}), 256) AS {_q(spec.key_name)}"]
    for name, typ, _ in spec.columns:
        c = _q(name)
        if name in spec.strip_patterns:
            c = f"regexp_replace({c}, '{spec.strip_patterns[name]}', '')"
        if name in spec.digit_columns:
            c = f"try_cast(trim(regexp_replace({c}, '[^0-9]', ' ')) AS INT)"
        elif spec.nullify_literal and typ == "string":
            c = f"nullif({c}, 'null')"
        exprs.append(f"{c} AS {_q(spec.clean_name(name))}")
    return tuple(exprs)


def clean_feed(raw: DataFrame, spec: FeedSpec, run_date: dt.date | str | Column) -> DataFrame:
    """Clean one feed's raw rows into its work-table shape.

    ``run_date`` is a date for a one-day load, or a column (such as
    ``F.col("load_date")``) when several drops are cleaned at once.
    """
    if isinstance(run_date, Column):
        raw = raw.withColumn("__run_date", run_date.cast("date"))
        day = "__run_date AS run_date"
    else:
        day = f"DATE '{dt.date.fromisoformat(str(run_date)).isoformat()}' AS run_date"
    key, *cols = clean_sql(spec)
    return raw.selectExpr(key, day, *cols)


def clean_customers(raw: DataFrame, run_date) -> DataFrame:
    """Customer feed to ``customer_details``: renames, date and key."""
    return clean_feed(raw, CUSTOMERS, run_date)


def clean_accounts(raw: DataFrame, run_date) -> DataFrame:
    """Account feed to ``account_details``: employment length parsed to an integer."""
    return clean_feed(raw, ACCOUNTS, run_date)


def clean_loans(raw: DataFrame, run_date) -> DataFrame:
    """Loan feed to ``loan_details``: units stripped, literal ``null`` nulled."""
    return clean_feed(raw, LOANS, run_date)


def clean_defaulters(raw: DataFrame, run_date) -> DataFrame:
    """Credit-history feed to ``defaulter_details``."""
    return clean_feed(raw, DEFAULTERS, run_date)


def clean_payments(raw: DataFrame, run_date) -> DataFrame:
    """Payment feed to ``payment_details``."""
    return clean_feed(raw, PAYMENTS, run_date)


def clean_investors(raw: DataFrame, run_date) -> DataFrame:
    """Investor feed to ``investor_details``: key and date only."""
    return clean_feed(raw, INVESTORS, run_date)


CLEANERS = {
    CUSTOMERS.name: clean_customers,
    ACCOUNTS.name: clean_accounts,
    LOANS.name: clean_loans,
    DEFAULTERS.name: clean_defaulters,
    PAYMENTS.name: clean_payments,
    INVESTORS.name: clean_investors,
}


#: Loan ids that must be present for a loan row to be loadable, in check order.
LOAN_REQUIRED_IDS = ("loan_id", "mem_id", "acc_id")


def loan_rejection_reason(cols: tuple[str, ...] = LOAN_REQUIRED_IDS) -> Column:
    """Name of the first id column that is NULL or the literal ``null``; NULL if valid."""
    expr = None
    for c in cols:
        bad = F.col(c).isNull() | (F.col(c) == "null")
        expr = F.when(bad, c) if expr is None else expr.when(bad, c)
    return expr


def split_invalid_loans(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw loan rows into (valid, quarantined-with-reason).

    Both halves come from one projection with a ``reason`` column, so each
    input row lands in exactly one of them.
    """
    tagged = raw.withColumn("reason", loan_rejection_reason())
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())
