"""Portfolio jobs: the published loan tables, outliers, losses, returns, forecasts and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditflow.operators import outlook, portfolio, release
from creditflow.sources.catalog import Warehouse, create_database, publish_table
from creditflow.sources.landing import Landing


def loan_book(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish the table ``loan_book``: one standardised row per loan from its newest records."""
    land = Landing(spark, data_dir)
    wh = warehouse or Warehouse.scratch(spark, "book")
    feeds = ("loan_details", "account_details", "loan_defaulters", "loan_payment")
    create_database(spark, wh.cooked_db, f"{wh.root}/cooked")
    book = portfolio.loan_book(*[land.raw(f) for f in feeds])
    return publish_table(book, wh.cooked("loan_book"), wh.cooked_path("loan_book"))


def loan_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans whose amount, rate or borrower income is extreme for their grade."""
    land = Landing(spark, data_dir)
    return portfolio.loan_outliers(portfolio.loan_book(land.raw("loan_details"), land.raw("account_details")))


def expected_loss_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss to expect on open loans per grade, from past charge-offs."""
    land = Landing(spark, data_dir)
    book = portfolio.loan_book(
        land.raw("loan_details"), land.raw("account_details"), payments=land.raw("loan_payment")
    )
    return portfolio.expected_loss_by_grade(book)


def investor_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each investor's shares have paid back, and how much sits in charged-off loans."""
    land = Landing(spark, data_dir)
    return portfolio.investor_returns(land.raw("loan_investors"), land.raw("loan_details"), land.raw("loan_payment"))


def recovery_on_charged_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount repaid before charge-off against the amount funded, per issue month."""
    land = Landing(spark, data_dir)
    return portfolio.recovery_on_charged_off(land.raw("loan_details"), land.raw("loan_payment"))


def repeat_borrowing_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of each first-loan month that take further loans, by months since."""
    return portfolio.repeat_borrowing_cohorts(Landing(spark, data_dir).raw("loan_details"))


def portfolio_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan portfolio by status as it was known on each drop day."""
    return portfolio.portfolio_over_time(Landing(spark, data_dir).raw("loan_details"))


def investor_cash_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each investor receives per month after the latest drop if all open loans pay on schedule."""
    land = Landing(spark, data_dir)
    latest = land.latest_load_date(("loan_details",))
    return outlook.investor_cash_forecast(land.raw("loan_investors"), land.raw("loan_details"), latest)


def investor_loss_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each investor's expected loss on open loans, and the loss that one case in twenty exceeds."""
    land = Landing(spark, data_dir)
    book = portfolio.loan_book(land.raw("loan_details"), land.raw("account_details"), payments=land.raw("loan_payment"))
    return outlook.investor_loss_at_risk(land.raw("loan_investors"), book)


def anonymised_loan_release(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish the table ``anonymised_loans``, in which place and age never single out a borrower."""
    land = Landing(spark, data_dir)
    wh = warehouse or Warehouse.scratch(spark, "release")
    create_database(spark, wh.cooked_db, f"{wh.root}/cooked")
    loans = release.anonymised_loans(
        portfolio.loan_book(land.raw("loan_details"), land.raw("account_details")), land.raw("loan_customer_data")
    )
    return publish_table(loans, wh.cooked("anonymised_loans"), wh.cooked_path("anonymised_loans"))
