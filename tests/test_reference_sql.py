"""Every job with a fully defined result equals its reference SQL run by DuckDB."""

import pytest

from creditflow.jobs import JOBS
from creditflow.plans.reference_sql import REFERENCE_SQL
from tests.helpers import assert_same_bag, duck


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_on_odd_rows(spark, odd_dir, name):
    assert_same_bag(JOBS[name](spark, odd_dir), duck(odd_dir).sql(REFERENCE_SQL[name]))


@pytest.mark.parametrize(
    "name",
    ["investor_exposure", "loan_current_state", "premium_percentage", "daily_feed_load", "member_loan_profile"],
)
def test_job_matches_reference_on_small_scale(spark, small_dir, name):
    assert_same_bag(JOBS[name](spark, small_dir), duck(small_dir).sql(REFERENCE_SQL[name]))
