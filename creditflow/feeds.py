"""Declarative description of the six raw loan feeds.

One ``FeedSpec`` per feed drives everything that depends on the feed's shape:
the typed positional read, the cleaner, the work-table DDL, the validation
report and the surrogate-key audit.  Keeping it in one place means a new column
is added once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
}


@dataclass(frozen=True)
class FeedSpec:
    """Shape and cleaning rules of one raw feed.

    ``columns`` lists ``(raw_name, type, nullable)`` in file order: feeds bind
    by position.  ``renames`` maps raw names to their clean names; ``key_cols``
    are the raw columns hashed into the surrogate ``key_name``.
    """

    name: str
    table: str
    key_name: str
    key_cols: tuple[str, ...]
    columns: tuple[tuple[str, str, bool], ...]
    renames: dict[str, str] = field(default_factory=dict)
    nullify_literal: bool = False
    strip_patterns: dict[str, str] = field(default_factory=dict)
    digit_columns: tuple[str, ...] = ()

    def __hash__(self) -> int:
        return hash((self.name, self.table, self.key_name, self.key_cols, self.columns))

    @property
    def raw_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(n, _TYPES[t], nullable) for n, t, nullable in self.columns]
        )

    @property
    def raw_names(self) -> list[str]:
        return [n for n, _, _ in self.columns]

    @property
    def required(self) -> list[str]:
        """Columns the feed declares non-nullable (never enforced on read)."""
        return [n for n, _, nullable in self.columns if not nullable]

    def clean_name(self, raw: str) -> str:
        return self.renames.get(raw, raw)

    def clean_type(self, raw: str) -> str:
        return "int" if raw in self.digit_columns else dict(
            (n, t) for n, t, _ in self.columns
        )[raw]

    @property
    def clean_columns(self) -> list[str]:
        """Work-table column order: key, run_date, then feed columns."""
        return [self.key_name, "run_date"] + [self.clean_name(n) for n in self.raw_names]

    @property
    def clean_schema(self) -> T.StructType:
        fields = [T.StructField(self.key_name, T.StringType()), T.StructField("run_date", T.DateType())]
        fields += [
            T.StructField(self.clean_name(n), _TYPES[self.clean_type(n)]) for n in self.raw_names
        ]
        return T.StructType(fields)


CUSTOMERS = FeedSpec(
    name="loan_customer_data",
    table="customer_details",
    key_name="customer_key",
    key_cols=("mem_id", "age", "state"),
    columns=(
        ("cust_id", "string", True),
        ("mem_id", "string", True),
        ("fst_name", "string", False),
        ("lst_name", "string", False),
        ("prm_status", "string", False),
        ("age", "int", False),
        ("state", "string", False),
        ("country", "string", False),
    ),
    renames={
        "cust_id": "customer_id",
        "mem_id": "member_id",
        "fst_name": "first_name",
        "lst_name": "last_name",
        "prm_status": "premium_status",
    },
)

ACCOUNTS = FeedSpec(
    name="account_details",
    table="account_details",
    key_name="account_key",
    key_cols=("acc_id", "mem_id", "loan_id"),
    columns=(
        ("acc_id", "string", False),
        ("mem_id", "string", False),
        ("loan_id", "string", False),
        ("grade", "string", True),
        ("sub_grade", "string", True),
        ("emp_title", "string", True),
        ("emp_length", "string", True),
        ("home_ownership", "string", True),
        ("annual_inc", "float", True),
        ("verification_status", "string", True),
        ("tot_hi_cred_lim", "float", True),
        ("application_type", "string", True),
        ("annual_inc_joint", "string", True),
        ("verification_status_joint", "string", True),
    ),
    renames={
        "acc_id": "account_id",
        "mem_id": "member_id",
        "emp_title": "employee_designation",
        "emp_length": "employee_experience",
        "annual_inc": "annual_income",
        "tot_hi_cred_lim": "total_high_credit_limit",
        "annual_inc_joint": "annual_income_joint",
    },
    digit_columns=("emp_length",),
)

LOANS = FeedSpec(
    name="loan_details",
    table="loan_details",
    key_name="loan_key",
    key_cols=("loan_id", "mem_id", "loan_amt"),
    columns=(
        ("loan_id", "string", False),
        ("mem_id", "string", False),
        ("acc_id", "string", False),
        ("loan_amt", "double", True),
        ("fnd_amt", "double", True),
        ("term", "string", True),
        ("interest", "string", True),
        ("installment", "float", True),
        ("issue_date", "date", True),
        ("loan_status", "string", True),
        ("purpose", "string", True),
        ("title", "string", True),
        ("disbursement_method", "string", True),
    ),
    renames={
        "mem_id": "member_id",
        "acc_id": "account_id",
        "loan_amt": "loan_amount",
        "fnd_amt": "funded_amount",
    },
    nullify_literal=True,
    # Units removed from the text columns: the word "months" and the percent sign.
    strip_patterns={"term": "months", "interest": "%"},
)

DEFAULTERS = FeedSpec(
    name="loan_defaulters",
    table="defaulter_details",
    key_name="loan_default_key",
    key_cols=("loan_id", "mem_id", "def_id"),
    columns=(
        ("loan_id", "string", False),
        ("mem_id", "string", False),
        ("def_id", "string", False),
        ("delinq_2yrs", "int", True),
        ("delinq_amnt", "float", True),
        ("pub_rec", "int", True),
        ("pub_rec_bankruptcies", "int", True),
        ("inq_last_6mths", "int", True),
        ("total_rec_late_fee", "float", True),
        ("hardship_flag", "string", True),
        ("hardship_type", "string", True),
        ("hardship_length", "int", True),
        ("hardship_amount", "float", True),
    ),
    renames={
        "mem_id": "member_id",
        "def_id": "loan_default_id",
        "delinq_2yrs": "defaulters_2yrs",
        "delinq_amnt": "defaulters_amount",
        "pub_rec": "public_records",
        "pub_rec_bankruptcies": "public_records_bankruptcies",
        "inq_last_6mths": "enquiries_6mnths",
        "total_rec_late_fee": "late_fee",
    },
    nullify_literal=True,
)

PAYMENTS = FeedSpec(
    name="loan_payment",
    table="payment_details",
    key_name="payment_key",
    key_cols=("loan_id", "mem_id", "latest_transaction_id"),
    columns=(
        ("loan_id", "string", False),
        ("mem_id", "string", False),
        ("latest_transaction_id", "string", False),
        ("funded_amnt_inv", "double", True),
        ("total_pymnt_rec", "float", True),
        ("installment", "float", True),
        ("last_pymnt_amnt", "float", True),
        ("last_pymnt_d", "date", True),
        ("next_pymnt_d", "date", True),
        ("pymnt_method", "string", True),
    ),
    renames={
        "mem_id": "member_id",
        "funded_amnt_inv": "funded_amount_investor",
        "total_pymnt_rec": "total_payment_recorded",
        "last_pymnt_amnt": "last_payment_amount",
        "last_pymnt_d": "last_payment_date",
        "next_pymnt_d": "next_payment_date",
        "pymnt_method": "payment_method",
    },
    nullify_literal=True,
)

INVESTORS = FeedSpec(
    name="loan_investors",
    table="investor_details",
    key_name="investor_loan_key",
    key_cols=("investor_loan_id", "loan_id", "investor_id"),
    columns=(
        ("investor_loan_id", "string", True),
        ("loan_id", "string", True),
        ("investor_id", "string", False),
        ("loan_funded_amt", "double", False),
        ("investor_type", "string", False),
        ("age", "int", False),
        ("state", "string", False),
        ("country", "string", False),
    ),
)

FEEDS: dict[str, FeedSpec] = {
    s.name: s for s in (CUSTOMERS, ACCOUNTS, LOANS, DEFAULTERS, PAYMENTS, INVESTORS)
}

#: The five feeds the scorecard reads, in the order the scoring joins use them.
SCORED_FEEDS = ("loan_payment", "loan_customer_data", "loan_defaulters", "loan_details", "account_details")
