"""What investors can expect of their open loans: payments per month, and losses in a bad case."""

from __future__ import annotations

import datetime as dt
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.operators.loans import SCHEDULE_TERMS
from creditflow.operators.portfolio import (
    expected_loss_by_grade,
    investor_shares,
    is_closed,
    standard_loans,
    unpaid_gap,
)

#: Scenarios simulated per investor.  The 95th percentile of so many is, but for one
#: investor in ten billion, within one percent of probability of the true one.
SCENARIOS = 20_000
#: Up to so many loans, all possible losses take less time than the scenarios.
EXACT_LOANS = 20
#: Loans of one investor that are simulated together.
SLICE_LOANS = 50_000


def investor_cash_forecast(investors: DataFrame, loans: DataFrame, after: dt.date) -> DataFrame:
    """What each investor receives per month after the day ``after`` if all open loans pay on schedule.

    Every instalment is dealt out by the shares in its loan.  Shares whose payments
    begin and end in the same months are added up before these months are listed, so
    even an investor in very many loans has few rows then.
    """
    due = F.transform(F.sequence(F.lit(1), "term_months"), lambda n: F.add_months("issue_date", n))
    paying = (
        standard_loans(loans, "installment")
        .where(~is_closed() & F.col("term_months").isin(*SCHEDULE_TERMS.values()))
        .where("issue_date IS NOT NULL AND installment IS NOT NULL AND funded_amount > 0")
        .withColumn("due", F.filter(due, lambda d: d > F.lit(after)))
        .where(F.size("due") > 0)
        .select(
            "loan_id",
            (F.col("installment").cast("double") / F.col("funded_amount")).alias("rate"),
            F.trunc(F.array_min("due"), "month").alias("first"),
            F.trunc(F.array_max("due"), "month").alias("last"),
        )
    )
    spans = (
        investor_shares(investors)
        .join(paying, "loan_id")
        .groupBy("investor_id", "first", "last")
        .agg(F.count("*").alias("loans"), F.sum(F.col("amount") * F.col("rate")).alias("amount"))
    )
    months = F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("due_month")
    return (
        spans.select("investor_id", months, "loans", "amount")
        .groupBy("investor_id", "due_month")
        .agg(F.sum("loans").alias("loans"), F.sum("amount").alias("expected_amount"))
    )


def _scenario_losses(rate: np.ndarray, loss: np.ndarray, seed: int) -> np.ndarray:
    """Total loss in each scenario, every loan failing in its ``rate`` of them independently."""
    rng, totals = np.random.default_rng(seed), np.zeros(SCENARIOS)
    for p in np.unique(rate[rate > 0]):
        alike = loss[rate == p]
        for some in np.array_split(alike, len(alike) // 1000 + 1):
            # Gaps between failures are geometric, so only failures cost time.  Ten deviations
            # more than expected are drawn, which reaches the last scenario of the last loan.
            trials = len(some) * SCENARIOS
            gaps = rng.geometric(p, int(trials * p + 10 * np.sqrt(trials * p) + 10))
            failures = np.cumsum(gaps) - 1
            failures = failures[failures < trials]
            totals += np.bincount(failures % SCENARIOS, some[failures // SCENARIOS], SCENARIOS)
    return totals


def _sums(rate: np.ndarray, loss: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every total loss that some loans can make, ascending, and the probability of each."""
    totals, chances = np.zeros(1), np.ones(1)
    for p, amount in zip(rate, loss):
        totals, chances = np.concatenate([totals, totals + amount]), np.concatenate([chances * (1 - p), chances * p])
    order = np.argsort(totals)
    return totals[order], chances[order]


def _exact_quantile(rate: np.ndarray, loss: np.ndarray, q: float = 0.95) -> float:
    """The smallest total loss that is not exceeded with probability ``q``.

    The loans are split into halves, whose totals are few; those of all loans are never listed.
    """
    (some, chance), (rest, chances) = _sums(rate[::2], loss[::2]), _sums(rate[1::2], loss[1::2])
    up_to = np.concatenate([[0.0], np.cumsum(chances)])
    low, high = some[0] + rest[0] - 1, some[-1] + rest[-1]
    rounding = 1e-15 * max(abs(low), abs(high))
    while high - low > rounding and (middle := (low + high) / 2) not in (low, high):
        if chance @ up_to[np.searchsorted(rest, middle - some, "right")] < q - 1e-12:
            low = middle
        else:
            high = middle
    # The next total above ``low`` is the one that was closed in on.
    return float((some + np.append(rest, np.inf)[np.searchsorted(rest, low - some, "right")]).min())


def investor_loss_at_risk(investors: DataFrame, book: DataFrame, slice_loans: int = SLICE_LOANS) -> DataFrame:
    """Expected loss of each investor on open loans, and the loss that only one case in twenty exceeds.

    Each open loan fails with the charge-off rate of its grade, independently of the
    others, and then loses the grade's usual part of what is unpaid.  The losses of up to
    ``EXACT_LOANS`` loans are worked out exactly, those of more are simulated.  Investors with more than ``slice_loans`` loans are cut into
    slices, whose losses are added up scenario by scenario, so no task holds them whole.
    """
    rates = expected_loss_by_grade(book).select(F.col("grade").alias("rated"), "charge_off_rate", "loss_severity")
    risky = (
        book.where(~is_closed() & (F.col("funded_amount") > 0))
        .join(rates, F.col("grade").eqNullSafe(F.col("rated")))
        .where("charge_off_rate IS NOT NULL AND loss_severity IS NOT NULL")
        .select("loan_id", "funded_amount", "charge_off_rate", "loss_severity", unpaid_gap().alias("gap"))
    )
    borne = F.col("amount") / F.col("funded_amount") * F.col("gap")
    shares = investor_shares(investors).join(risky, "loan_id")
    # At most one investor per slice_loans shares.
    large = (
        shares.groupBy(F.col("investor_id").alias("large"))
        .agg(F.ceil(F.count("*") / F.lit(slice_loans)).cast("int").alias("slices"))
        .where("slices > 1")
    )
    part = F.pmod(F.xxhash64("loan_id"), F.coalesce("slices", F.lit(1))).cast("int")
    exposed = shares.join(large, F.col("investor_id").eqNullSafe(F.col("large")), "left").select(
        "investor_id",
        part.alias("part"),
        F.coalesce("slices", F.lit(1)).alias("slices"),
        borne.alias("exposure"),
        F.col("charge_off_rate").alias("rate"),
        (borne * F.col("loss_severity")).alias("loss"),
    )

    def simulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            open_loans, losses = batch["open_loans"], []
            rates, amounts = (open_loans.values.field(i).to_numpy() for i in (0, 1))
            ends = open_loans.offsets.to_numpy()
            for row, (start, end) in enumerate(zip(ends[:-1], ends[1:])):
                rate, loss = rates[start:end], amounts[start:end]
                whole, failing = batch["slices"][row].as_py() == 1, rate > 0
                if whole and failing.sum() <= EXACT_LOANS:
                    losses.append([_exact_quantile(rate[failing], loss[failing])])
                    continue
                # The seed follows from the key, so a repeated task gives the same result.
                key = [batch[k][row].as_py() for k in ("investor_id", "part")]
                scenarios = _scenario_losses(rate, loss, zlib.crc32(repr(key).encode()))
                losses.append(np.quantile(scenarios, [0.95], method="inverted_cdf") if whole else scenarios)
            kept = [batch[c] for c in ("investor_id", "loans", "exposure", "expected_loss")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(losses, pa.list_(pa.float64()))], ["investor_id", "loans", "exposure", "expected_loss", "losses"]
            )

    # One row per investor, or slice of one; its loans are sorted, so a repeated task finds the same order.
    simulated = exposed.groupBy("investor_id", "part").agg(
        F.max("slices").alias("slices"),
        F.count("*").alias("loans"),
        F.sum("exposure").alias("exposure"),
        F.sum(F.col("rate") * F.col("loss")).alias("expected_loss"),
        F.sort_array(F.collect_list(F.struct("rate", "loss"))).alias("open_loans"),
    ).mapInArrow(simulate, "investor_id string, loans long, exposure double, expected_loss double, losses array<double>")
    sums = ("loans", "exposure", "expected_loss")
    return (
        simulated.select("investor_id", *sums, F.posexplode("losses").alias("scenario", "loss"))
        .groupBy("investor_id", "scenario")
        .agg(*[F.sum(c).alias(c) for c in (*sums, "loss")])
        .groupBy("investor_id")
        .agg(*[F.max(c).alias(c) for c in sums], F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY loss)").alias("loss_p95"))
    )
