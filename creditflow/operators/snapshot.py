"""What a scoring run reads: the cleaned rows of the five scored feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

IDENTITY = ("member_id", "first_name", "last_name", "state", "country")


@dataclass(frozen=True)
class Snapshot:
    """Cleaned work rows of the five scored feeds.

    With ``by=()`` the frames hold one load date.  With ``by=("run_date",)``
    they may hold many, and every join also matches on ``run_date``, so each
    day is scored against its own snapshot in a single job.
    """

    payments: DataFrame
    customers: DataFrame
    defaulters: DataFrame
    loans: DataFrame
    accounts: DataFrame
    by: tuple[str, ...] = ()
