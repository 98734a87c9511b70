"""Read-only report jobs over a folder of landed feed tables.

Each job takes ``(spark, data_dir)`` plus optional parameters and returns a
lazy DataFrame; nothing is collected.  Jobs that need a day default to the
most recent drop present in the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.feeds import FEEDS
from creditflow.operators import customers as cust
from creditflow.operators import history, investors, ledger, loans, quality
from creditflow.sources.landing import Landing

LOAN_LEVEL_FEEDS = ("account_details", "loan_details", "loan_defaulters", "loan_payment")


def _day(land: Landing, day: dt.date | None, feeds) -> dt.date:
    return day if day is not None else land.latest_load_date(feeds)


# Customer summaries over every drop -------------------------------------------------


def customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows per (state, country) across all load dates."""
    return cust.customer_counts(Landing(spark, data_dir).work("loan_customer_data"))


def premium_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct premium members per (country, state)."""
    return cust.premium_counts(Landing(spark, data_dir).work("loan_customer_data"))


def premium_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium members as a percentage of customer rows per (country, state)."""
    return cust.premium_percentage(Landing(spark, data_dir).work("loan_customer_data"))


def premium_age_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium customer rows per (country, age band)."""
    return cust.premium_age_counts(Landing(spark, data_dir).work("loan_customer_data"))


def average_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age per (state, country) as two-decimal text."""
    return cust.average_age(Landing(spark, data_dir).work("loan_customer_data"))


def premium_percentage_snapshot(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """Premium share per (country, state) from one drop only, so reloads do not dilute it."""
    land = Landing(spark, data_dir)
    d = _day(land, day, ("loan_customer_data",))
    return cust.premium_percentage(land.work_day("loan_customer_data", d))


def state_customer_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, members, premium members, premium share and mean age per (country, state)."""
    return cust.state_customer_dashboard(Landing(spark, data_dir).work("loan_customer_data"))


def approx_distinct_members_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct member estimate per (country, state)."""
    return cust.approx_distinct_members_by_state(Landing(spark, data_dir).work("loan_customer_data"))


# Load bookkeeping ------------------------------------------------------------------


def feed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger status of every arrived (day, feed) pair."""
    land = Landing(spark, data_dir)
    return ledger.feed_status(land.listing(), land.ledger())


def missing_feed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which each feed is missing, as ranges with the reason."""
    land = Landing(spark, data_dir)
    return ledger.missing_feed_days(land.listing(), land.ledger())


def pending_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrived (day, feed) pairs not yet completed."""
    land = Landing(spark, data_dir)
    return ledger.pending_feeds(land.listing(), land.ledger())


def feed_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict and lateness of every landed file."""
    return ledger.feed_arrival_audit(Landing(spark, data_dir).listing())


# Data quality ----------------------------------------------------------------------


def loan_reload_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan contents delivered more than once."""
    return quality.loan_reload_duplicates(Landing(spark, data_dir).raw("loan_details"))


def load_date_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every feed per load date."""
    land = Landing(spark, data_dir)
    return quality.load_date_row_counts({f: land.table(f).select("load_date") for f in FEEDS})


def feed_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows missing a required column, per feed and load date."""
    land = Landing(spark, data_dir)
    return quality.feed_validation_report({f: land.raw(f) for f in FEEDS})


def surrogate_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate keys shared by different source tuples."""
    land = Landing(spark, data_dir)
    return quality.surrogate_key_collisions({f: land.raw(f) for f in FEEDS})


def orphan_member_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan-level rows whose member has no customer record."""
    land = Landing(spark, data_dir)
    return quality.orphan_member_records(
        {f: land.raw(f) for f in LOAN_LEVEL_FEEDS}, land.raw("loan_customer_data")
    )


# Investors -------------------------------------------------------------------------


def investor_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares, loans, funded total and largest share per investor."""
    return investors.investor_exposure(Landing(spark, data_dir).raw("loan_investors"))


def loan_funding_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funded amount against investor shares per loan."""
    land = Landing(spark, data_dir)
    return investors.loan_funding_coverage(land.raw("loan_details"), land.raw("loan_investors"))


def top_investors_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five largest investors per investor country."""
    return investors.top_investors_by_country(Landing(spark, data_dir).raw("loan_investors"))


def investor_orphan_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investor shares pointing to no delivered loan."""
    land = Landing(spark, data_dir)
    return investors.investor_orphan_shares(land.raw("loan_investors"), land.raw("loan_details"))


def investor_profile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investors, shares and amount per (country, state, investor type)."""
    return investors.investor_profile_counts(Landing(spark, data_dir).raw("loan_investors"))


def approx_heavy_investors(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Investors holding at least ``share`` of all investor rows."""
    return investors.heavy_investors(Landing(spark, data_dir).raw("loan_investors"), share)


# Loans, accounts, payments ---------------------------------------------------------


def payment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly instalment schedule of every loan."""
    return loans.payment_schedule(Landing(spark, data_dir).raw("loan_details"))


def payment_recency(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """Days since last payment as of one drop, bucketed."""
    land = Landing(spark, data_dir)
    d = _day(land, day, ("loan_payment",))
    pay = land.raw("loan_payment").where(F.col("load_date") == F.lit(d))
    return loans.payment_recency(pay, d)


def hardship_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hardship plans and late fees per hardship flag and type."""
    return loans.hardship_summary(Landing(spark, data_dir).raw("loan_defaulters"))


def employment_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and income per parsed employment length."""
    return loans.employment_length_profile(Landing(spark, data_dir).raw("account_details"))


def loan_to_income_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans per band of funded amount over income."""
    land = Landing(spark, data_dir)
    return loans.loan_to_income_bands(land.raw("loan_details"), land.raw("account_details"))


def joint_application_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Individual against joint applications."""
    return loans.joint_application_summary(Landing(spark, data_dir).raw("account_details"))


def monthly_issuance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, funded total and mean rate per issue month."""
    return loans.monthly_issuance(Landing(spark, data_dir).raw("loan_details"))


def status_mix_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct loans per (grade, status)."""
    land = Landing(spark, data_dir)
    return loans.status_mix_by_grade(land.raw("loan_details"), land.raw("account_details"))


def interest_by_term_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates per (term, grade)."""
    land = Landing(spark, data_dir)
    return loans.interest_by_term_grade(land.raw("loan_details"), land.raw("account_details"))


def charge_off_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge-off share per borrower (country, state)."""
    land = Landing(spark, data_dir)
    return loans.charge_off_rate_by_state(land.raw("loan_details"), land.raw("loan_customer_data"))


def member_loan_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per member of the loan feed."""
    land = Landing(spark, data_dir)
    return loans.member_loan_profile(
        land.raw("loan_details"),
        land.raw("account_details"),
        land.raw("loan_payment"),
        land.raw("loan_investors"),
        land.raw("loan_customer_data"),
    )


def stratified_loan_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01) -> DataFrame:
    """A reproducible one-percent sample of loans within each grade."""
    land = Landing(spark, data_dir)
    return loans.stratified_sample(land.raw("loan_details"), land.raw("account_details"), fraction)


# Current state and history ---------------------------------------------------------


def payment_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest payment snapshot of every loan."""
    return history.payment_latest_snapshot(Landing(spark, data_dir).raw("loan_payment"))


def loan_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 loan status history."""
    return history.loan_status_history(Landing(spark, data_dir).raw("loan_details"))


def premium_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 premium flag history."""
    return history.premium_status_history(Landing(spark, data_dir).raw("loan_customer_data"))


def vintage_charge_off_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge-off rate per issue-month cohort."""
    return loans.vintage_charge_off_rates(Landing(spark, data_dir).raw("loan_details"))


def status_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a loan's status moves from one value to another between periods."""
    return loans.status_roll_rates(history.loan_status_history(Landing(spark, data_dir).raw("loan_details")))


def payment_delinquency_ladder(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """Loans and unpaid amount per days-past-due band, from each loan's newest payment snapshot up to a day."""
    land = Landing(spark, data_dir)
    d = _day(land, day, ("loan_payment",))
    seen = land.raw("loan_payment").where(F.col("load_date") <= F.lit(d))
    return loans.payment_delinquency_ladder(history.payment_latest_snapshot(seen), d)


def investor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop: funded total and the shares of the largest and the ten largest investors."""
    return investors.investor_concentration(Landing(spark, data_dir).raw("loan_investors"))
