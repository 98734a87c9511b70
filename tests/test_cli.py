"""The command line runs a job and writes its full result."""

import tempfile

import pytest

from creditflow import jobs
from creditflow.sources.catalog import shared_dir


def test_cli_writes_the_job_result(spark, small_dir):
    out = tempfile.mkdtemp(prefix="cli-", dir=shared_dir(spark).split(":", 1)[-1]) + "/result"
    jobs.main(["premium_counts", small_dir, "--out", out])
    assert spark.read.parquet(out).count() == jobs.JOBS["premium_counts"](spark, small_dir).count()


def test_cli_rejects_a_day_for_jobs_without_one(spark, small_dir):
    with pytest.raises(SystemExit):
        jobs.main(["customer_counts", small_dir, "--day", "2024-01-15"])
