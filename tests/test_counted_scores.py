"""Counted score rows: equal to pairing all rows, also where a member has very many."""

import collections
import itertools

from pyspark.sql import functions as F

from creditflow.functions.scorecard import DEFAULT_CARD
from creditflow.operators import counted_scores, scoring
from creditflow.operators.snapshot import Snapshot


def _hot(spark, rows):
    """One member with ``rows`` different rows in each loan-level feed, and one with a single row."""
    ids = spark.range(rows).selectExpr("id", "'H' AS member_id").unionByName(spark.sql("SELECT 0L AS id, 'S' AS member_id"))
    return Snapshot(
        payments=ids.selectExpr(
            "member_id", "CAST(id AS FLOAT) AS last_payment_amount", "CAST(100 AS FLOAT) AS installment",
            "CAST(id * 10 AS FLOAT) AS total_payment_recorded", "CAST(5000 AS DOUBLE) AS funded_amount_investor",
        ),
        customers=spark.sql("SELECT * FROM VALUES ('H', 'F', 'L', 'st', 'co'), ('S', 'F', 'L', 'st', 'co') AS c(member_id, first_name, last_name, state, country)"),
        defaulters=ids.selectExpr(
            "member_id", "CAST(id % 7 AS INT) AS defaulters_2yrs", "CAST(id % 5 AS INT) AS public_records",
            "CAST(id % 3 AS INT) AS public_records_bankruptcies", "CAST(id % 11 AS INT) AS enquiries_6mnths", "if(id % 2 = 0, 'N', 'Y') AS hardship_flag",
        ),
        loans=ids.selectExpr("member_id", "if(id % 3 = 0, 'Current', 'Fully Paid') AS loan_status", "CAST(1000 + id AS DOUBLE) AS funded_amount"),
        accounts=ids.selectExpr(
            "member_id", "if(id % 2 = 0, 'OWN', 'RENT') AS home_ownership", "CAST(900 + 7 * id AS FLOAT) AS total_high_credit_limit",
            "'B' AS grade", "concat('B', 1 + id % 5) AS sub_grade",
        ),
    )


def test_a_thousand_rows_in_each_feed_are_counted_not_paired(spark):
    scores = counted_scores.counted_scores(_hot(spark, 1000))
    fanout = {r["member_id"]: r["score_rows"] for r in counted_scores.score_fanout_by_member(scores).collect()}
    assert fanout == {"H": 1000**4}
    assert {r["member_id"] for r in counted_scores.mean_member_scores(scores).collect()} == {"H", "S"}


def test_counts_equal_pairing_every_row(spark):
    snap = _hot(spark, 6)
    points = scoring.financial_points(snap).where("member_id = 'H'")
    card = DEFAULT_CARD
    weighed = collections.Counter(
        float(
            card.payment_weight * (r["last_payment_pts"] + r["total_payment_pts"])
            + card.default_weight * sum(r[c] for c in scoring.DEFAULT_POINT_COLS)
        )
        + float(card.financial_weight) * sum(r[c] for c in scoring.FINANCIAL_POINT_COLS)
        for r in points.collect()
    )
    rounded = lambda counts: {round(k, 6): n for k, n in counts.items()}
    rows = scoring.loan_scores(snap).where("member_id = 'H'").collect()
    assert len(rows) == 6**4
    assert rounded(collections.Counter(r["loan_score"] for r in rows)) == rounded(weighed)


def test_repeated_rows_are_written_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(counted_scores, "COPIES_TOGETHER", 10)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        counted = spark.createDataFrame([("a", 1), ("b", 1005), ("c", 0), (None, 20)], "x string, copies long")
        rows = counted_scores.repeated(counted).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert collections.Counter(r["x"] for r in rows) == {"a": 1, "b": 1005, None: 20}
    assert len({r["task"] for r in rows if r["x"] == "b"}) > 2


def test_quantiles_follow_the_counts(spark):
    rows = [("X", s, n) for s, n in ((10, 5), (20, 4), (30, 1))] + [("Y", 7, 1), ("X", None, 50)]
    scores = spark.createDataFrame(rows, "country string, loan_score int, copies long")
    got = {r["country"]: tuple(r)[1:] for r in counted_scores.score_quantiles_by_country(scores).collect()}
    every = sorted(itertools.chain.from_iterable([s] * n for c, s, n in rows if c == "X" and s))
    assert got == {"X": (10, every[4], every[8]), "Y": (1, 7.0, 7.0)}
