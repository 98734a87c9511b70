"""Cleaners and column functions on rows built in the test, including odd values."""

import datetime as dt
import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditflow.feeds import ACCOUNTS, CUSTOMERS, FEEDS, LOANS
from creditflow.functions import columns as C
from creditflow.operators import customers as cust
from creditflow.operators.cleaning import clean_feed, split_invalid_loans

DAY = dt.date(2024, 1, 15)


def nullable(schema):
    """The feed schema with every column nullable, as file reads give it."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_surrogate_key_joins_parts_without_separator(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("a", None)], "x string, y string")
    keys = [r[0] for r in df.select(C.surrogate_key("x", "y")).collect()]
    assert keys == [sha("abc"), sha("abc"), None]


def test_nullify_literal_is_exact_and_case_sensitive(spark):
    df = spark.createDataFrame([("null", 1), ("NULL", 2), (" null", 3), (None, 4)], "s string, n int")
    assert [r[0] for r in C.nullify_literal(df).orderBy("n").collect()] == [None, "NULL", " null", None]


def test_digits_to_int(spark):
    vals = ["10+ years", "< 1 year", "n/a", "1-2 years", "null", None, "3 years"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    assert [r[0] for r in df.select(C.digits_to_int("s")).collect()] == [10, 1, None, None, None, None, 3]


def test_strip_tokens_keeps_spaces(spark):
    df = spark.createDataFrame([("36 months", "13.56%")], "term string, interest string")
    assert tuple(C.strip_tokens(df, LOANS.strip_patterns).first()) == ("36 ", "13.56")


def test_age_bands(spark):
    ages = [18, 25, 26, 35, 36, 45, 17, 46, None]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    assert [r[0] for r in df.select(C.age_range("age")).collect()] == [
        "Youngsters", "Youngsters", "Working class", "Working class", "Middle Age", "Middle Age",
        "Senior Citizens", "Senior Citizens", "Senior Citizens",
    ]


def test_average_age_is_two_decimal_text(spark):
    df = spark.createDataFrame([("S", "K", 20), ("S", "K", 21), ("S", "K", None)], "state string, country string, age int")
    assert cust.average_age(df).first()["average_age"] == "20.50"


def test_premium_share_with_reload_and_no_premium(spark):
    rows = [("K", "S", "M1", "TRUE"), ("K", "S", "M2", "FALSE"), ("K", "S", "M3", "true"),
            ("K", "T", "M4", "FALSE")]
    df = spark.createDataFrame(rows, "country string, state string, member_id string, premium_status string")
    assert [tuple(r) for r in cust.premium_percentage(df).collect()] == [("K", "S", 33.33)]
    twice = df.unionByName(df)
    assert [tuple(r) for r in cust.premium_percentage(twice).collect()] == [("K", "S", 16.67)]


def _customer_rows(spark):
    # Made-up customer rows with odd values: NULL ids, the literal 'null', padded text.
    rows = [
        ("C1", "5000000001", "Ana", "Lee", "TRUE", 30, "Avon", "Belmora"),
        ("C2", " 5000000002", "ÉLISE ", "null", "FALSE ", 17, "avon ", None),
        ("C3", None, "Bo", "Ng", None, None, None, "Belmora"),
        ("C1", "5000000001", "Ana", "Lee", "TRUE", 30, "Avon", "Belmora"),
    ]
    return spark.createDataFrame(rows, nullable(CUSTOMERS.raw_schema))


def test_customer_cleaner_keeps_every_row_and_text(spark):
    out = clean_feed(_customer_rows(spark), CUSTOMERS, DAY)
    assert out.columns == CUSTOMERS.clean_columns
    rows = out.collect()
    assert len(rows) == 4
    assert rows[0]["customer_key"] == sha("500000000130Avon")
    assert rows[1]["member_id"] == " 5000000002" and rows[1]["last_name"] == "null"
    assert rows[2]["customer_key"] is None
    assert {r["run_date"] for r in rows} == {DAY}


def test_account_cleaner_parses_experience_and_keeps_null_text(spark):
    raw = spark.createDataFrame(
        [("A1", "M1", "L1", "A", "A1", "null", "10+ years", "null", 1.0, "V", 2.0, "INDIVIDUAL", "null", None)],
        nullable(ACCOUNTS.raw_schema),
    )
    r = clean_feed(raw, ACCOUNTS, DAY).first()
    assert r["employee_experience"] == 10
    assert r["home_ownership"] == "null" and r["employee_designation"] == "null"


def test_loan_cleaner_hashes_before_nulling(spark):
    raw = spark.createDataFrame(
        [("L1", "null", "A1", 5000.0, 5000.0, " 36 months", "13.56%", 200.0, DAY, "null", "car", "NULL", "Cash")],
        nullable(LOANS.raw_schema),
    )
    r = clean_feed(raw, LOANS, DAY).first()
    assert r["loan_key"] == sha("L1null5000.0")
    assert r["member_id"] is None and r["loan_status"] is None and r["title"] == "NULL"
    assert r["term"] == " 36 " and r["interest"] == "13.56"


_text = st.one_of(st.none(), st.sampled_from(["null", "NULL", "", " x", "5000000001", "Ünï"]), st.text(max_size=6))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(_text, _text, _text, st.one_of(st.none(), st.integers(-5, 200))), max_size=12))
def test_cleaners_keep_row_count(spark, rows):
    raw = spark.createDataFrame(
        [(a, b, "f", "l", c, age, "s", "k") for a, b, c, age in rows], nullable(CUSTOMERS.raw_schema)
    )
    assert clean_feed(raw, CUSTOMERS, DAY).count() == len(rows)


def test_cleaners_need_no_shuffle(spark):
    for spec in FEEDS.values():
        raw = spark.createDataFrame([], nullable(spec.raw_schema))
        plan = clean_feed(raw, spec, DAY)._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "PythonUDF" not in plan and "EvalPython" not in plan


def test_quarantine_split_is_a_partition(spark):
    raw = spark.createDataFrame(
        [("L1", "M1", "A1"), (None, "M2", "A2"), ("L3", "null", None), ("L4", "M4", "null"), ("L1", "M1", "A1")],
        "loan_id string, mem_id string, acc_id string",
    )
    valid, bad = split_invalid_loans(raw)
    assert valid.count() + bad.count() == 5
    assert sorted(r["reason"] for r in bad.collect()) == ["acc_id", "loan_id", "mem_id"]
    assert valid.where(F.col("loan_id") == "L1").count() == 2


def test_key_collisions_count_distinct_splits(spark):
    from creditflow.operators.quality import surrogate_key_collisions

    # Made-up investor rows: ('ab','c','x') and ('a','bc','x') share a key, repeats do not count.
    rows = [("ab", "c", "x", 1.0, "Individual", 30, "S", "K", DAY), ("a", "bc", "x", 1.0, "Individual", 30, "S", "K", DAY),
            ("a", "bc", "x", 2.0, "Individual", 30, "S", "K", DAY), ("abc", "", "x", 1.0, "Individual", 30, "S", "K", DAY),
            ("q", "r", "s", 1.0, "Individual", 30, "S", "K", DAY), (None, "r", "s", 1.0, "Individual", 30, "S", "K", DAY)]
    schema = T.StructType(nullable(FEEDS["loan_investors"].raw_schema).fields + [T.StructField("load_date", T.DateType())])
    df = spark.createDataFrame(rows, schema)
    got = [tuple(r) for r in surrogate_key_collisions({"loan_investors": df}).collect()]
    assert got == [("loan_investors", sha("abcx"), 3)]
