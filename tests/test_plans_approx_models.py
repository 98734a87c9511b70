"""Plan shapes, approximate answers within their bounds, and learned results."""

import collections
import math
import re

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from creditflow.functions.scorecard import DEFAULT_CARD
from creditflow.operators import models, scoring
from creditflow.plans import models as model_jobs
from creditflow.plans import reports
from creditflow.plans import scoring as score_jobs
from creditflow.sources.landing import Landing


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_combines_equal_rows_before_each_shuffle(spark, small_dir):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(score_jobs.loan_grades(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    steps = [line.strip(" :+-") for line in plan.splitlines()]
    below = [re.sub(r"^\*?\(\d+\) ", "", after) for step, after in zip(steps, steps[1:]) if step.startswith("Exchange hashpartitioning")]
    # Payments, customers, defaulters, loans and accounts reach the joins as counted rows.
    assert sum("partial_count" in step for step in below) == 5
    assert not any(step.startswith(("Scan", "FileScan", "Filter")) for step in below)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_report_plans_stay_on_the_jvm(spark, small_dir):
    for job in (reports.premium_percentage, reports.investor_exposure, reports.member_loan_profile,
                reports.loan_status_history, score_jobs.payment_points):
        assert "EvalPython" not in _plan(job(spark, small_dir))


def test_scans_are_pruned_and_filtered(spark, small_dir):
    plan = _plan(score_jobs.payment_points(spark, small_dir))
    assert "PushedFilters: [IsNotNull(load_date), EqualTo(load_date" in plan
    assert "ReadSchema: struct<mem_id:string,funded_amnt_inv:double,total_pymnt_rec:float" in plan


def test_distinct_member_estimate_within_five_percent(spark, mid_dir):
    est = {(r[0], r[1]): r[2] for r in reports.approx_distinct_members_by_state(spark, mid_dir).collect()}
    c = Landing(spark, mid_dir).table("loan_customer_data")
    exact = {(r[0], r[1]): r[2] for r in c.groupBy("country", "state").agg(F.countDistinct("mem_id")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, k


def test_score_quantiles_rank_within_one_percent(spark, mid_dir):
    graded = score_jobs.loan_grades(spark, mid_dir).where(F.col("loan_score").isNotNull())
    scores = collections.defaultdict(list)
    for r in graded.select("country", "loan_score").collect():
        scores[r[0]].append(r[1])
    for r in score_jobs.approx_score_quantiles_by_country(spark, mid_dir).collect():
        vals = sorted(scores[r["country"]])
        n = len(vals)
        assert r["n"] == n
        tol = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - q * n) <= tol for k in ranks), (r["country"], q)


def test_heavy_investors_cover_the_threshold(spark, mid_dir):
    inv = Landing(spark, mid_dir).table("loan_investors")
    n = inv.count()
    exact = {r[0]: r[1] for r in inv.where("investor_id IS NOT NULL").groupBy("investor_id").count().collect()}
    got = {r[0]: r[1] for r in reports.approx_heavy_investors(spark, mid_dir).collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= got.keys()
    assert all(exact[k] >= 0.009 * n and abs(v - exact[k]) <= 0.001 * n for k, v in got.items())


def test_charge_off_model_beats_chance_on_held_out_loans(spark, mid_dir):
    land = Landing(spark, mid_dir)
    scored = model_jobs.default_risk_model(spark, mid_dir)
    labels = models.loan_outcomes(land.raw("loan_details"))
    assert scored.count() == labels.count()
    held = scored.join(labels, "loan_id").where(F.col("loan_id").endswith("7"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_charged_off", labelCol="label").evaluate(held)
    assert auc >= 0.60
    assert scored.where((F.col("p_charged_off") < 0) | (F.col("p_charged_off") > 1)).count() == 0


def test_weight_search_auc_matches_brute_force(spark, small_dir):
    land = Landing(spark, small_dir)
    w = {f: land.work(f) for f in ("loan_payment", "loan_customer_data", "loan_defaulters", "loan_details", "account_details")}
    snap = scoring.Snapshot(w["loan_payment"], w["loan_customer_data"], w["loan_defaulters"], w["loan_details"],
                            w["account_details"], by=("run_date",))
    comp = scoring.labelled_components(snap, DEFAULT_CARD)
    rows = comp.collect()
    grid = [(0.2, 0.45, 0.35), (0.5, 0.5, 0.0)]
    got = {(r[0], r[1], r[2]): r[3] for r in models.tune_weights(comp, grid).collect()}
    for a, b, c in grid:
        s = [(round(r["payment"] * a + r["history"] * b + r["financial"] * c, 6), r["label"]) for r in rows]
        pos = [x for x, y in s if y == 1]
        neg = [x for x, y in s if y == 0]
        wins = sum((1.0 if p < q else 0.5 if p == q else 0.0) for p in pos for q in neg)
        assert abs(got[(a, b, c)] - wins / (len(pos) * len(neg))) < 1e-9


def test_components_match_union_find(spark, odd_dir):
    land = Landing(spark, odd_dir)
    comp = {(r[0], r[1]): r[2] for r in model_jobs.member_investor_components(spark, odd_dir).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    members_of = collections.defaultdict(set)
    for loan, mem in land.raw("loan_details").select("loan_id", "mem_id").collect():
        if mem is not None:
            find(("member", mem))
            if loan is not None:
                members_of[loan].add(mem)
    for loan, inv in land.raw("loan_investors").select("loan_id", "investor_id").collect():
        if inv is not None:
            find(("investor", inv))
            for mem in members_of.get(loan, ()):
                parent[find(("investor", inv))] = find(("member", mem))
    groups = collections.defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    expected = {}
    for nodes in groups.values():
        mems = sorted(v for k, v in nodes if k == "member")
        label = mems[0] if mems else sorted(v for k, v in nodes if k == "investor")[0]
        expected.update({(v, k): label for k, v in nodes})
    assert comp == expected


def test_segments_cover_every_member(spark, small_dir):
    seg = model_jobs.borrower_segments(spark, small_dir)
    members = Landing(spark, small_dir).raw("loan_details").where("mem_id IS NOT NULL").select("mem_id").distinct()
    assert seg.count() == members.count()
    assert seg.select("segment").distinct().count() <= 5


def test_stratified_sample_is_reproducible_and_per_grade(spark, mid_dir):
    a = reports.stratified_loan_sample(spark, mid_dir, fraction=0.2)
    b = reports.stratified_loan_sample(spark, mid_dir, fraction=0.2)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    grades = {r[0] for r in a.collect()}
    assert {"A", "B", "C"} <= grades


def test_member_with_most_rows_stays_complete(spark):
    # Made-up members: H has nearly all credit-history rows.
    from tests.test_scorecard import ACC, CUS, DEF, LOAN, PAY

    members = [f"M{i}" for i in range(200)] + ["H"]
    history = spark.range(60_000).selectExpr(
        "if(id < 200, concat('M', id), 'H') AS member_id", "int(id % 7) AS defaulters_2yrs", "int(id % 3) AS public_records",
        "0 AS public_records_bankruptcies", "int(id % 2) AS enquiries_6mnths", "'N' AS hardship_flag",
    ).to(spark.createDataFrame([], DEF).schema)
    snap = scoring.Snapshot(
        spark.createDataFrame([(m, 100.0, 100.0, 10.0, 100.0) for m in members], PAY),
        spark.createDataFrame([(m, "S", "K", "F", "L") for m in members], CUS),
        history,
        spark.createDataFrame([("H", "Current", 500.0), ("H", "Fully Paid", 500.0)], LOAN),
        spark.createDataFrame([("H", "OWN", 9000.0, "A", "A1")], ACC),
    )
    counts = {r["member_id"]: r["count"] for r in scoring.loan_grade(snap).groupBy("member_id").count().collect()}
    assert counts.pop("H") == 2 * 59_800
    assert len(counts) == 200 and set(counts.values()) == {1}
