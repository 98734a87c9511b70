"""Learned views of credit risk: charge-off probability, borrower segments, weight search.

Features are built per loan (or per member) with grouped aggregates and
equi-joins on the loan id, then handed to Spark ML, whose estimators train
with distributed tree-aggregates: no row leaves the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.columns import digits_to_int, rate_value, term_months

#: Grade letters in order of risk; a grade's feature value is its position.
GRADE_ORDER = ("A", "B", "C", "D", "E", "F", "G")
CLOSED_STATUSES = ("fully paid", "charged off")

NUMERIC_FEATURES = (
    "grade_rank",
    "sub_grade_rank",
    "rate",
    "term_months",
    "fnd_amt",
    "installment",
    "annual_inc",
    "loan_to_income",
    "emp_years",
    "home_own",
    "home_rent",
    "home_mortgage",
    "delinq_2yrs",
    "pub_rec",
    "pub_rec_bankruptcies",
    "inq_last_6mths",
    "hardship",
    "grade_missing",
    "rate_missing",
)


def _grade_rank(c: Column) -> Column:
    expr = None
    for i, g in enumerate(GRADE_ORDER, start=1):
        cond = F.upper(F.trim(c)) == g
        expr = F.when(cond, i) if expr is None else expr.when(cond, i)
    return expr


def loan_outcomes(loans: DataFrame) -> DataFrame:
    """Closed loans and their label: 1 if any of its rows is charged off."""
    status = F.lower(F.trim("loan_status"))
    return (
        loans.where(F.col("loan_id").isNotNull() & status.isin(*CLOSED_STATUSES))
        .groupBy("loan_id")
        .agg(F.max((status == "charged off").cast("int")).alias("label"))
    )


def loan_features(loans: DataFrame, accounts: DataFrame, defaulters: DataFrame) -> DataFrame:
    """One numeric feature row per loan id; missing values become 0 plus flags.

    The loan status is never a feature.
    """
    l = (
        loans.where(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(
            F.max(rate_value("interest")).alias("rate"),
            F.max(term_months("term")).alias("term_months"),
            F.max("fnd_amt").alias("fnd_amt"),
            F.max(F.col("installment").cast("double")).alias("installment"),
        )
    )
    home = F.lower(F.col("home_ownership"))
    a = (
        accounts.where(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(
            F.max(_grade_rank(F.col("grade"))).alias("grade_rank"),
            F.max(F.regexp_extract("sub_grade", r"([1-5])$", 1).try_cast("int")).alias("sub_grade_rank"),
            F.max(F.col("annual_inc").cast("double")).alias("annual_inc"),
            F.max(digits_to_int("emp_length")).alias("emp_years"),
            F.max(home.contains("own").cast("int")).alias("home_own"),
            F.max(home.contains("rent").cast("int")).alias("home_rent"),
            F.max(home.contains("mortgage").cast("int")).alias("home_mortgage"),
        )
    )

    def clipped(c: str) -> Column:
        return F.greatest(F.least(F.col(c), F.lit(20)), F.lit(0))

    d = (
        defaulters.where(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(
            F.max(clipped("delinq_2yrs")).alias("delinq_2yrs"),
            F.max(clipped("pub_rec")).alias("pub_rec"),
            F.max(clipped("pub_rec_bankruptcies")).alias("pub_rec_bankruptcies"),
            F.max(clipped("inq_last_6mths")).alias("inq_last_6mths"),
            F.max((F.upper(F.col("hardship_flag")) == "Y").cast("int")).alias("hardship"),
        )
    )
    joined = l.join(a, "loan_id", "left").join(d, "loan_id", "left")
    ratio = F.when(F.col("annual_inc") > 0, F.col("fnd_amt") / F.col("annual_inc"))
    return joined.select(
        "loan_id",
        *[c for c in joined.columns if c != "loan_id"],
        F.least(F.coalesce(ratio, F.lit(0.0)), F.lit(10.0)).alias("loan_to_income"),
        F.col("grade_rank").isNull().cast("int").alias("grade_missing"),
        F.col("rate").isNull().cast("int").alias("rate_missing"),
    ).fillna(0)


def _assembler(cols) -> list:
    return [
        VectorAssembler(inputCols=list(cols), outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
    ]


def default_risk_model(
    loans: DataFrame,
    accounts: DataFrame,
    defaulters: DataFrame,
    holdout=lambda loan_id: loan_id.endswith("7"),
    reg: float = 0.01,
) -> DataFrame:
    """Charge-off probability of every closed loan from a logistic regression.

    Loans for which ``holdout(loan_id column)`` is true are scored but not
    trained on, so they measure out-of-sample accuracy.
    """
    data = loan_outcomes(loans).join(loan_features(loans, accounts, defaulters), "loan_id", "left").fillna(0)
    train = data.where(~holdout(F.col("loan_id")))
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100)
    model = Pipeline(stages=_assembler(NUMERIC_FEATURES) + [lr]).fit(train)
    scored = model.transform(data)
    return scored.select("loan_id", vector_to_array("probability")[1].alias("p_charged_off"))


SEGMENT_FEATURES = ("annual_inc", "fnd_amt", "rate", "grade_rank", "delinq_2yrs", "pub_rec", "inq_last_6mths")


def borrower_segments(
    loans: DataFrame, accounts: DataFrame, defaulters: DataFrame, k: int = 5, seed: int = 11
) -> DataFrame:
    """K-means segments of borrowers (members) on income, amount, rate, grade and history.

    A member's features average over its loans; features are standardised so
    no unit dominates the distance.  An unknown income, and every feature of a
    member whose loans carry no id, takes the mean of all members.
    """
    per_loan = loan_features(loans, accounts, defaulters)
    members = loans.select("loan_id", "mem_id").where(F.col("mem_id").isNotNull()).distinct()
    per_member = (
        members.join(per_loan.withColumn("annual_inc", F.nullif("annual_inc", F.lit(0.0))), "loan_id", "left")
        .groupBy("mem_id")
        .agg(*[F.avg(c).alias(c) for c in SEGMENT_FEATURES], F.count("loan_id").alias("loans"))
    )
    columns = list(SEGMENT_FEATURES)
    per_member = Imputer(inputCols=columns, outputCols=columns).fit(per_member).transform(per_member)
    km = KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed)
    model = Pipeline(stages=_assembler(SEGMENT_FEATURES) + [km]).fit(per_member)
    return model.transform(per_member).select("mem_id", "segment", "loans", *SEGMENT_FEATURES)


def weight_grid(step: float = 0.05) -> list[tuple[float, float, float]]:
    """All (payment, credit-history, financial) weights on a simplex grid summing to 1."""
    n = round(1 / step)
    return [(i / n, j / n, (n - i - j) / n) for i in range(n + 1) for j in range(n + 1 - i)]


def tune_weights(components: DataFrame, grid: list[tuple[float, float, float]]) -> DataFrame:
    """Area under the ROC curve of every weight triple on labelled component rows.

    ``components`` has ``payment``, ``history``, ``financial`` sums and a 0/1
    ``label``.  Rows are first reduced to counts per distinct component triple
    (a space fixed by the scorecard, not by the data), then each weight triple
    ranks those triples; AUC is the Mann-Whitney statistic with ties halved.
    """
    hist = components.groupBy("payment", "history", "financial").agg(
        F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg")
    )
    weights = F.explode(
        F.array(*[F.struct(F.lit(a).alias("wp"), F.lit(b).alias("wh"), F.lit(c).alias("wf")) for a, b, c in grid])
    )
    scored = hist.select("*", weights.alias("w")).select(
        F.col("w.wp").alias("payment_weight"),
        F.col("w.wh").alias("default_weight"),
        F.col("w.wf").alias("financial_weight"),
        (F.col("payment") * F.col("w.wp") + F.col("history") * F.col("w.wh") + F.col("financial") * F.col("w.wf"))
        .alias("score"),
        "pos",
        "neg",
    )
    keys = ["payment_weight", "default_weight", "financial_weight"]
    by_score = scored.groupBy(*keys, F.round("score", 6).alias("score")).agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    )
    # Higher score = safer borrower, so a charged-off loan should rank low.
    w = Window.partitionBy(*keys).orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = by_score.withColumn("neg_above", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    return (
        ranked.groupBy(*keys)
        .agg(
            F.sum(F.col("pos") * (F.col("neg_above") + 0.5 * F.col("neg"))).alias("wins"),
            F.sum("pos").alias("p"),
            F.sum("neg").alias("n"),
        )
        .where((F.col("p") > 0) & (F.col("n") > 0))
        .select(*keys, (F.col("wins") / (F.col("p") * F.col("n"))).alias("auc"))
        .withColumn("rank", F.row_number().over(Window.orderBy(F.col("auc").desc(), *keys)))
    )
