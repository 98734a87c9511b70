"""Catalogue of runnable jobs and a small command line to run one.

    python -m creditflow.jobs <job> <data_dir> [--day YYYY-MM-DD] [--warehouse ROOT] [--out PATH]

runs a job over a folder of landed feed tables and either shows a sample or
writes the full result as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from creditflow.plans import backlog, current, daily, ingest, models, portfolio, privacy, reports, scoring
from creditflow.sources.catalog import Warehouse
from creditflow.streaming import jobs as streams

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "feed_status": reports.feed_status,
    "pending_feeds": reports.pending_feeds,
    "missing_feed_days": reports.missing_feed_days,
    "upsert_ledger": ingest.upsert_ledger,
    "feed_arrival_audit": reports.feed_arrival_audit,
    "loan_reload_duplicates": reports.loan_reload_duplicates,
    "load_date_row_counts": reports.load_date_row_counts,
    "feed_validation_report": reports.feed_validation_report,
    "quarantine_invalid_loans": ingest.quarantine_invalid_loans,
    "surrogate_key_collisions": reports.surrogate_key_collisions,
    "orphan_member_records": reports.orphan_member_records,
    "ingest_customer_feed": ingest.ingest_customer_feed,
    "ingest_account_feed": ingest.ingest_account_feed,
    "ingest_loan_feed": ingest.ingest_loan_feed,
    "ingest_defaulter_feed": ingest.ingest_defaulter_feed,
    "ingest_payment_feed": ingest.ingest_payment_feed,
    "ingest_investor_feed": ingest.ingest_investor_feed,
    "daily_feed_load": ingest.daily_feed_load,
    "rerun_feed_load": ingest.rerun_feed_load,
    "landing_backlog_load": backlog.landing_backlog_load,
    "rescue_unreadable_values": backlog.rescue_unreadable_values,
    "daily_run": daily.daily_run,
    "follow_loan_drops": streams.follow_loan_drops,
    "follow_ledger_status": streams.follow_ledger_status,
    "follow_funding_totals": streams.follow_funding_totals,
    "follow_payment_weeks": streams.follow_payment_weeks,
    "follow_live_scores": streams.follow_live_scores,
    "erase_member_data": privacy.erase_member_data,
    "investor_exposure": reports.investor_exposure,
    "loan_funding_coverage": reports.loan_funding_coverage,
    "top_investors_by_country": reports.top_investors_by_country,
    "investor_orphan_shares": reports.investor_orphan_shares,
    "investor_profile_counts": reports.investor_profile_counts,
    "approx_heavy_investors": reports.approx_heavy_investors,
    "payment_schedule": reports.payment_schedule,
    "payment_recency": reports.payment_recency,
    "hardship_summary": reports.hardship_summary,
    "employment_length_profile": reports.employment_length_profile,
    "loan_to_income_bands": reports.loan_to_income_bands,
    "joint_application_summary": reports.joint_application_summary,
    "monthly_issuance": reports.monthly_issuance,
    "status_mix_by_grade": reports.status_mix_by_grade,
    "interest_by_term_grade": reports.interest_by_term_grade,
    "charge_off_rate_by_state": reports.charge_off_rate_by_state,
    "member_loan_profile": reports.member_loan_profile,
    "stratified_loan_sample": reports.stratified_loan_sample,
    "vintage_charge_off_rates": reports.vintage_charge_off_rates,
    "status_roll_rates": reports.status_roll_rates,
    "payment_delinquency_ladder": reports.payment_delinquency_ladder,
    "investor_concentration": reports.investor_concentration,
    "loan_book": portfolio.loan_book,
    "loan_outliers": portfolio.loan_outliers,
    "expected_loss_by_grade": portfolio.expected_loss_by_grade,
    "investor_returns": portfolio.investor_returns,
    "investor_cash_forecast": portfolio.investor_cash_forecast,
    "investor_loss_at_risk": portfolio.investor_loss_at_risk,
    "anonymised_loan_release": portfolio.anonymised_loan_release,
    "recovery_on_charged_off": portfolio.recovery_on_charged_off,
    "portfolio_over_time": portfolio.portfolio_over_time,
    "repeat_borrowing_cohorts": portfolio.repeat_borrowing_cohorts,
    "loan_current_state": current.loan_current_state,
    "loan_status_history": reports.loan_status_history,
    "customer_current_state": current.customer_current_state,
    "premium_status_history": reports.premium_status_history,
    "payment_latest_snapshot": reports.payment_latest_snapshot,
    "payment_points": scoring.payment_points,
    "default_points": scoring.default_points,
    "financial_points": scoring.financial_points,
    "score_components": scoring.score_components,
    "loan_scores": scoring.loan_scores,
    "loan_score_run": scoring.loan_score_run,
    "loan_grades": scoring.loan_grades,
    "loan_grades_documented": scoring.loan_grades_documented,
    "off_baseline_payments": scoring.off_baseline_payments,
    "ungraded_borrowers": scoring.ungraded_borrowers,
    "grade_a_borrowers": scoring.grade_a_borrowers,
    "score_fanout_by_member": scoring.score_fanout_by_member,
    "grade_distribution_by_country": scoring.grade_distribution_by_country,
    "approx_score_quantiles_by_country": scoring.approx_score_quantiles_by_country,
    "grade_migration": scoring.grade_migration,
    "score_quantiles_over_time": scoring.score_quantiles_over_time,
    "score_backtest": scoring.score_backtest,
    "member_score_history": scoring.member_score_history,
    "loan_score_backfill": scoring.loan_score_backfill,
    "default_risk_model": models.default_risk_model,
    "borrower_segments": models.borrower_segments,
    "scorecard_weight_tuning": models.scorecard_weight_tuning,
    "member_investor_components": models.member_investor_components,
    "publish_customer_summaries": daily.publish_customer_summaries,
    "customer_counts": reports.customer_counts,
    "premium_counts": reports.premium_counts,
    "premium_percentage": reports.premium_percentage,
    "premium_age_counts": reports.premium_age_counts,
    "average_age": reports.average_age,
    "premium_percentage_snapshot": reports.premium_percentage_snapshot,
    "state_customer_dashboard": reports.state_customer_dashboard,
    "approx_distinct_members_by_state": reports.approx_distinct_members_by_state,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one loan analytics job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding <feed>.parquet tables")
    parser.add_argument("--out", help="write the full result here as Parquet (must not exist yet)")
    parser.add_argument("--day", type=dt.date.fromisoformat, help="load date for jobs that take one (default: latest)")
    parser.add_argument(
        "--warehouse", help="keep tables below this folder, so later runs go on from them (default: a new one each run)"
    )
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    kwargs = {"day": args.day, "warehouse": args.warehouse and Warehouse(args.warehouse.rstrip("/"))}
    kwargs = {name: value for name, value in kwargs.items() if value is not None}
    for name in kwargs.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} does not take a {name}")
    spark = SparkSession.builder.appName(f"creditflow-{args.job}").getOrCreate()
    df = job(spark, args.data_dir, **kwargs)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
