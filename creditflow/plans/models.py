"""Model and network jobs over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditflow.feeds import SCORED_FEEDS
from creditflow.functions.scorecard import DEFAULT_CARD, Scorecard
from creditflow.operators import graph, models
from creditflow.operators import scoring as sc
from creditflow.sources.catalog import shared_dir
from creditflow.sources.landing import Landing


def default_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge-off probability of every closed loan (loan ids ending in 7 held out)."""
    land = Landing(spark, data_dir)
    return models.default_risk_model(land.raw("loan_details"), land.raw("account_details"), land.raw("loan_defaulters"))


def borrower_segments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """K-means borrower segments."""
    land = Landing(spark, data_dir)
    return models.borrower_segments(
        land.raw("loan_details"), land.raw("account_details"), land.raw("loan_defaulters"), k
    )


def scorecard_weight_tuning(spark: SparkSession, data_dir: str, card: Scorecard = DEFAULT_CARD, step: float = 0.05) -> DataFrame:
    """AUC of every component weighting over all drops, best first."""
    land = Landing(spark, data_dir)
    w = {f: land.work(f) for f in SCORED_FEEDS}
    snap = sc.Snapshot(
        payments=w["loan_payment"],
        customers=w["loan_customer_data"],
        defaulters=w["loan_defaulters"],
        loans=w["loan_details"],
        accounts=w["account_details"],
        by=("run_date",),
    )
    return models.tune_weights(sc.labelled_components(snap, card), models.weight_grid(step))


def member_investor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected funding networks of members and investors."""
    land = Landing(spark, data_dir)
    return graph.connected_components(land.raw("loan_details"), land.raw("loan_investors"), shared_dir(spark))
