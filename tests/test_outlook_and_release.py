"""Investors' losses in a bad case against exact distributions, and the loan release, on hand-made rows."""

import datetime as dt

import numpy as np
import pytest

from creditflow.operators import outlook, release
from creditflow.plans import portfolio

DAY = dt.date(2024, 1, 1)
BOOK = "loan_id string, mem_id string, issue_date date, funded_amount double, term_months int, interest_rate double, loan_status string, purpose string, grade string, total_paid float"


def _loan(name, status, grade, funded=100.0, paid=0.0, member="M"):
    return (name, member, DAY, funded, 36, 10.0, status, None, grade, paid)


def _exact(rate, losses):
    """Every total loss and its probability."""
    known = {0.0: 1.0}
    for loss in losses:
        after = {}
        for total, p in known.items():
            after[total] = after.get(total, 0) + p * (1 - rate)
            after[total + loss] = after.get(total + loss, 0) + p * rate
        known = after
    return known


@pytest.fixture(scope="module")
def at_risk(spark):
    """Grade B fails one time in four and then loses half; A never fails; C has no closed loan."""
    closed = [_loan("b1", "CHARGED OFF", "B", paid=50.0)] + [_loan(f"b{n}", "FULLY PAID", "B", paid=100.0) for n in (2, 3, 4)]
    closed += [_loan("a1", "FULLY PAID", "A"), _loan("a2", "CHARGED OFF", "A", funded=0.0)]
    opened = [_loan(f"L{n}", "CURRENT", "B", funded=100.0 * n) for n in range(1, 11)]
    opened += [_loan("C1", None, "C"), _loan("A1", None, "A"), _loan("Z", "CURRENT", "B", funded=0.0), _loan("paid", None, "B", paid=500.0)]
    shares = [("few", f"L{n}", 100.0 * n) for n in (1, 2, 3)] + [("all", f"L{n}", 50.0 * n) for n in range(1, 11)]
    shares += [("one", "L1", 10.0), ("one", "L1", 10.0), ("one", "C1", 5.0), (None, "L2", None), ("none", "C1", 5.0), ("none", "Z", 5.0), ("even", "paid", 100.0)]
    book = spark.createDataFrame(closed + opened, BOOK)
    rows = [(i, loan, amount, DAY + dt.timedelta(days=n)) for n, (i, loan, amount) in enumerate(shares)]
    return spark.createDataFrame(rows, "investor_id string, loan_id string, loan_funded_amt double, load_date date"), book


@pytest.mark.parametrize("slice_loans", [outlook.SLICE_LOANS, 3])
def test_bad_case_losses_follow_the_exact_distribution(at_risk, slice_loans):
    got = {r["investor_id"]: r for r in outlook.investor_loss_at_risk(*at_risk, slice_loans).collect()}
    borne = {"few": [100.0, 200.0, 300.0], "all": [50.0 * n for n in range(1, 11)], "one": [10.0], None: [0.0], "even": [0.0]}
    assert got.keys() == borne.keys()
    for investor, gaps in borne.items():
        r, known = got[investor], _exact(0.25, [g / 2 for g in gaps])
        assert (r["loans"], r["exposure"]) == (len(gaps), pytest.approx(sum(gaps)))
        assert r["expected_loss"] == pytest.approx(sum(gaps) / 8)
        assert sum(p for loss, p in known.items() if loss <= r["loss_p95"] + 1e-9) >= 0.94
        assert sum(p for loss, p in known.items() if loss < r["loss_p95"] - 1e-9) <= 0.96


def test_many_loans_come_close_to_the_normal_distribution():
    losses = np.linspace(1, 3, 2500)
    totals = outlook._scenario_losses(np.full(2500, 0.1), losses, 1)
    spread = np.sqrt(0.09 * (losses**2).sum())
    assert totals.mean() == pytest.approx(0.1 * losses.sum(), abs=0.05 * spread)
    assert np.mean(totals <= 0.1 * losses.sum() + 1.645 * spread) == pytest.approx(0.95, abs=0.01)
    assert set(outlook._scenario_losses(np.array([1.0, 0.0]), np.array([2.0, 7.0]), 1)) == {2.0}


def _released(spark, groups, least=3):
    """``groups``: (country, state, age, members) with one loan each; returns the traits published."""
    people = [(f"{i}-{n}", c, s, a) for i, (c, s, a, members) in enumerate(groups) for n in range(members)]
    customers = spark.createDataFrame([(*p, DAY) for p in people], "mem_id string, country string, state string, age int, load_date date")
    loans = [_loan(p[0], None, "A", member=p[0]) for p in people]
    loans += [_loan(f"x{n}", None, "A", member=None) for n in range(5)]
    out = release.anonymised_loans(spark.createDataFrame(loans, BOOK), customers, least)
    return sorted((tuple(r)[-3:] for r in out.collect()), key=repr)


def test_rare_places_and_ages_are_hidden_step_by_step(spark):
    groups = [("US", "NY", 20, 3), ("US", "TX", 20, 2), ("US", None, 20, 1), ("FR", "75", 30, 1), ("DE", "BE", 40, 1)]
    rest = [("*", "*", "*")] * 7  # two members and the five loans of an unknown one
    assert _released(spark, groups) == sorted(
        [("US", "NY", "Youngsters")] * 3 + [("US", "*", "Youngsters")] * 3 + rest, key=repr
    )


def test_loans_of_too_few_members_are_left_out(spark):
    assert _released(spark, [("US", "NY", 20, 3), ("FR", "75", 30, 1)]) == [("US", "NY", "Youngsters")] * 3


def test_release_covers_ten_members_everywhere(spark, odd_dir):
    assert portfolio.anonymised_loan_release(spark, odd_dir).groupBy("country", "state", "age_range").count().where("count < 10").isEmpty()
