"""Reference SQL (DuckDB dialect) stating what each report returns.

Each constant is a self-contained query over the landed tables registered as
views under their own names (``loan_details``, ``feed_files``, ...).  They are
written independently of the Spark code, from the definitions of the reports,
and the tests compare every job with its statement.  Jobs that take a day
default to the latest load date; the SQL derives the same day.
"""

from __future__ import annotations

_LATEST_SCORED_DAY = """(SELECT max(load_date) FROM (
    SELECT load_date FROM loan_payment UNION ALL SELECT load_date FROM loan_customer_data
    UNION ALL SELECT load_date FROM loan_defaulters UNION ALL SELECT load_date FROM loan_details
    UNION ALL SELECT load_date FROM account_details))"""


def _nul(c: str) -> str:
    return f"CASE WHEN {c} = 'null' THEN NULL ELSE {c} END"


CUSTOMER_COUNTS_SQL = "SELECT state, country, count(*) AS total_count FROM loan_customer_data GROUP BY state, country"

PREMIUM_COUNTS_SQL = """SELECT country, state, count(DISTINCT mem_id) AS total_premium_members_count
FROM loan_customer_data WHERE prm_status = 'TRUE' AND mem_id IS NOT NULL GROUP BY country, state"""

AVERAGE_AGE_SQL = """SELECT state, country,
  CASE WHEN avg(age) IS NULL THEN NULL ELSE format('{:,.2f}', avg(age)) END AS average_age
FROM loan_customer_data GROUP BY state, country"""


def _premium_share(where: str) -> str:
    return f"""WITH base AS (SELECT * FROM loan_customer_data WHERE {where}),
tot AS (SELECT country, state, count(*) AS total FROM base GROUP BY country, state),
prem AS (SELECT country, state, count(DISTINCT mem_id) AS premium FROM base
         WHERE prm_status = 'TRUE' AND mem_id IS NOT NULL GROUP BY country, state)
SELECT t.country, t.state,
  CAST(round(CAST(CAST(p.premium / t.total * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)
    AS percent_of_premium_members
FROM tot t JOIN prem p ON t.country = p.country AND t.state = p.state"""


PREMIUM_PERCENTAGE_SQL = _premium_share("TRUE")
PREMIUM_PERCENTAGE_SNAPSHOT_SQL = _premium_share(
    "load_date = (SELECT max(load_date) FROM loan_customer_data)"
)

STATE_CUSTOMER_DASHBOARD_SQL = """SELECT country, state, count(*) AS customer_rows,
  count(DISTINCT mem_id) AS members,
  count(DISTINCT CASE WHEN prm_status = 'TRUE' THEN mem_id END) AS premium_members,
  CASE WHEN count(DISTINCT mem_id) = 0 THEN NULL
       ELSE count(DISTINCT CASE WHEN prm_status = 'TRUE' THEN mem_id END) / count(DISTINCT mem_id) END
    AS premium_share,
  avg(age) AS mean_age
FROM loan_customer_data WHERE country IS NOT NULL AND state IS NOT NULL GROUP BY country, state"""

# Ledger ------------------------------------------------------------------------------

_ARRIVALS = """arr AS (
  SELECT DISTINCT CAST(modification_time AS DATE) AS run_date,
         left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 4) AS feed
  FROM feed_files WHERE lower(regexp_extract(path, '[^/]*$')) LIKE '%.csv')"""

FEED_STATUS_SQL = f"""WITH {_ARRIVALS}
SELECT a.run_date, a.feed, l.status FROM arr a
LEFT JOIN run_ledger l ON l.run_date = a.run_date AND l.notebook_name = a.feed"""

PENDING_FEEDS_SQL = f"""WITH {_ARRIVALS}
SELECT a.run_date, a.feed FROM arr a
WHERE NOT EXISTS (SELECT 1 FROM run_ledger l WHERE l.run_date = a.run_date
                  AND l.notebook_name = a.feed AND l.status = 'completed')"""

UPSERT_LEDGER_SQL = f"""WITH {_ARRIVALS},
u AS (SELECT a.run_date, a.feed AS notebook_name, 'completed' AS status FROM arr a
      WHERE NOT EXISTS (SELECT 1 FROM run_ledger l WHERE l.run_date = a.run_date
                        AND l.notebook_name = a.feed AND l.status = 'completed'))
SELECT l.run_date, l.notebook_name, l.status FROM run_ledger l
WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.run_date = l.run_date AND u.notebook_name = l.notebook_name)
UNION ALL SELECT run_date, notebook_name, status FROM u"""

DAILY_FEED_LOAD_SQL = f"""WITH {_ARRIVALS},
d AS (SELECT coalesce(max(a.run_date) FILTER (
        a.feed IN ('loan_customer_data', 'account_details', 'loan_details', 'loan_defaulters', 'loan_payment', 'loan_investors')
        AND NOT EXISTS (SELECT 1 FROM run_ledger l WHERE l.run_date = a.run_date
                        AND l.notebook_name = a.feed AND l.status = 'completed')), max(a.run_date)) AS d FROM arr a),
p AS (SELECT a.run_date, a.feed FROM arr a WHERE a.run_date = (SELECT d FROM d)
      AND NOT EXISTS (SELECT 1 FROM run_ledger l WHERE l.run_date = a.run_date
                      AND l.notebook_name = a.feed AND l.status = 'completed'))
SELECT l.run_date, l.notebook_name, l.status FROM run_ledger l
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.run_date = l.run_date AND p.feed = l.notebook_name)
UNION ALL
SELECT run_date, feed, CASE WHEN feed IN ('loan_customer_data', 'account_details', 'loan_details',
  'loan_defaulters', 'loan_payment', 'loan_investors') THEN 'completed' ELSE 'failed' END FROM p"""

FEED_ARRIVAL_AUDIT_SQL = """WITH f AS (SELECT path, length, CAST(modification_time AS DATE) AS run_date,
  regexp_extract(path, '[^/]*$') AS name,
  TRY_CAST(regexp_extract(path, '/(\\d{4}-\\d{2}-\\d{2})/', 1) AS DATE) AS folder_day FROM feed_files)
SELECT path, run_date,
  CASE WHEN lower(name) NOT LIKE '%.csv' THEN 'not_csv'
       WHEN left(name, length(name) - 4) NOT IN ('loan_customer_data', 'account_details', 'loan_details',
            'loan_defaulters', 'loan_payment', 'loan_investors') THEN 'unknown_feed'
       WHEN length = 0 THEN 'empty' ELSE 'accepted' END AS verdict,
  coalesce(run_date > folder_day, false) AS late
FROM f"""

# Data quality ------------------------------------------------------------------------

LOAN_RELOAD_DUPLICATES_SQL = """SELECT loan_id, count(*) AS copies, count(DISTINCT load_date) AS load_dates,
  min(load_date) AS first_load_date, max(load_date) AS last_load_date
FROM loan_details
GROUP BY loan_id, mem_id, acc_id, loan_amt, fnd_amt, term, interest, installment, issue_date, loan_status,
  purpose, title, disbursement_method
HAVING count(*) >= 2"""

_FEED_TABLES = (
    "loan_customer_data", "account_details", "loan_details", "loan_defaulters", "loan_payment", "loan_investors",
)

LOAD_DATE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS feed, load_date, count(*) AS row_count FROM {t} GROUP BY load_date" for t in _FEED_TABLES
)

_REQUIRED = {
    "loan_customer_data": ("fst_name", "lst_name", "prm_status", "age", "state", "country"),
    "account_details": ("acc_id", "mem_id", "loan_id"),
    "loan_details": ("loan_id", "mem_id", "acc_id"),
    "loan_defaulters": ("loan_id", "mem_id", "def_id"),
    "loan_payment": ("loan_id", "mem_id", "latest_transaction_id"),
    "loan_investors": ("investor_id", "loan_funded_amt", "investor_type", "age", "state", "country"),
}

FEED_VALIDATION_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS feed, load_date, count(*) AS rows,
  count(*) FILTER (WHERE {' OR '.join(f'{c} IS NULL' for c in cols)}) AS rows_missing_required,
  count(*) FILTER (WHERE {' OR '.join(f'{c} IS NULL' for c in cols)}) / count(*) AS missing_share
FROM {t} GROUP BY load_date"""
    for t, cols in _REQUIRED.items()
)

_KEY_PARTS = {
    "loan_customer_data": ("mem_id", "CAST(age AS VARCHAR)", "state"),
    "account_details": ("acc_id", "mem_id", "loan_id"),
    "loan_details": ("loan_id", "mem_id", "CAST(loan_amt AS VARCHAR)"),
    "loan_defaulters": ("loan_id", "mem_id", "def_id"),
    "loan_payment": ("loan_id", "mem_id", "latest_transaction_id"),
    "loan_investors": ("investor_loan_id", "loan_id", "investor_id"),
}

SURROGATE_KEY_COLLISIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS feed, sha256({' || '.join(p)}) AS key,
  count(DISTINCT ({', '.join(p)})) AS tuples
FROM {t} WHERE ({' || '.join(p)}) IS NOT NULL GROUP BY 2 HAVING count(DISTINCT ({', '.join(p)})) >= 2"""
    for t, p in _KEY_PARTS.items()
)

ORPHAN_MEMBER_RECORDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS feed, loan_id, mem_id, load_date FROM {t} x
WHERE x.mem_id IS NULL OR NOT EXISTS (SELECT 1 FROM loan_customer_data c WHERE c.mem_id = x.mem_id)"""
    for t in ("account_details", "loan_details", "loan_defaulters", "loan_payment")
)

QUARANTINE_INVALID_LOANS_SQL = """SELECT loan_id, mem_id, acc_id, load_date,
  CASE WHEN loan_id IS NULL OR loan_id = 'null' THEN 'loan_id'
       WHEN mem_id IS NULL OR mem_id = 'null' THEN 'mem_id' ELSE 'acc_id' END AS reason
FROM loan_details
WHERE loan_id IS NULL OR loan_id = 'null' OR mem_id IS NULL OR mem_id = 'null' OR acc_id IS NULL OR acc_id = 'null'"""

# Ingest ------------------------------------------------------------------------------


def _latest(t: str) -> str:
    return f"(SELECT max(load_date) FROM {t})"


INGEST_CUSTOMER_FEED_SQL = f"""SELECT sha256(mem_id || CAST(age AS VARCHAR) || state) AS customer_key,
  load_date AS run_date, cust_id AS customer_id, mem_id AS member_id, fst_name AS first_name,
  lst_name AS last_name, prm_status AS premium_status, age, state, country
FROM loan_customer_data WHERE load_date = {_latest('loan_customer_data')}"""

INGEST_ACCOUNT_FEED_SQL = f"""SELECT sha256(acc_id || mem_id || loan_id) AS account_key, load_date AS run_date,
  acc_id AS account_id, mem_id AS member_id, loan_id, grade, sub_grade, emp_title AS employee_designation,
  TRY_CAST(trim(regexp_replace(emp_length, '[^0-9]', ' ', 'g')) AS INTEGER) AS employee_experience,
  home_ownership, annual_inc AS annual_income, verification_status,
  tot_hi_cred_lim AS total_high_credit_limit, application_type,
  annual_inc_joint AS annual_income_joint, verification_status_joint
FROM account_details WHERE load_date = {_latest('account_details')}"""


def _loan_clean(where: str) -> str:
    cols = {
        "loan_id": "loan_id",
        "member_id": "mem_id",
        "account_id": "acc_id",
        "term": "regexp_replace(term, 'months', '', 'g')",
        "interest": "regexp_replace(interest, '%', '', 'g')",
        "loan_status": "loan_status",
        "purpose": "purpose",
        "title": "title",
        "disbursement_method": "disbursement_method",
    }
    n = {k: _nul(v) for k, v in cols.items()}
    return f"""SELECT sha256(loan_id || mem_id || CAST(loan_amt AS VARCHAR)) AS loan_key, load_date AS run_date,
  {n['loan_id']} AS loan_id, {n['member_id']} AS member_id, {n['account_id']} AS account_id,
  loan_amt AS loan_amount, fnd_amt AS funded_amount, {n['term']} AS term, {n['interest']} AS interest,
  installment, issue_date, {n['loan_status']} AS loan_status, {n['purpose']} AS purpose,
  {n['title']} AS title, {n['disbursement_method']} AS disbursement_method
FROM loan_details WHERE {where}"""


INGEST_LOAN_FEED_SQL = _loan_clean(f"load_date = {_latest('loan_details')}")
RERUN_FEED_LOAD_SQL = INGEST_LOAN_FEED_SQL

INGEST_DEFAULTER_FEED_SQL = f"""SELECT sha256(loan_id || mem_id || def_id) AS loan_default_key, load_date AS run_date,
  {_nul('loan_id')} AS loan_id, {_nul('mem_id')} AS member_id, {_nul('def_id')} AS loan_default_id,
  delinq_2yrs AS defaulters_2yrs, delinq_amnt AS defaulters_amount, pub_rec AS public_records,
  pub_rec_bankruptcies AS public_records_bankruptcies, inq_last_6mths AS enquiries_6mnths,
  total_rec_late_fee AS late_fee, {_nul('hardship_flag')} AS hardship_flag,
  {_nul('hardship_type')} AS hardship_type, hardship_length, hardship_amount
FROM loan_defaulters WHERE load_date = {_latest('loan_defaulters')}"""

INGEST_PAYMENT_FEED_SQL = f"""SELECT sha256(loan_id || mem_id || latest_transaction_id) AS payment_key,
  load_date AS run_date, {_nul('loan_id')} AS loan_id, {_nul('mem_id')} AS member_id,
  {_nul('latest_transaction_id')} AS latest_transaction_id, funded_amnt_inv AS funded_amount_investor,
  total_pymnt_rec AS total_payment_recorded, installment, last_pymnt_amnt AS last_payment_amount,
  last_pymnt_d AS last_payment_date, next_pymnt_d AS next_payment_date, {_nul('pymnt_method')} AS payment_method
FROM loan_payment WHERE load_date = {_latest('loan_payment')}"""

INGEST_INVESTOR_FEED_SQL = f"""SELECT sha256(investor_loan_id || loan_id || investor_id) AS investor_loan_key,
  load_date AS run_date, investor_loan_id, loan_id, investor_id, loan_funded_amt, investor_type, age, state, country
FROM loan_investors WHERE load_date = {_latest('loan_investors')}"""

# Investors ---------------------------------------------------------------------------

_INV = "(SELECT DISTINCT * EXCLUDE (load_date) FROM loan_investors)"

INVESTOR_EXPOSURE_SQL = f"""SELECT investor_id, count(*) AS shares, count(DISTINCT loan_id) AS loans,
  sum(loan_funded_amt) AS funded_total, max(loan_funded_amt) AS largest_share
FROM {_INV} GROUP BY investor_id"""

LOAN_FUNDING_COVERAGE_SQL = f"""WITH l AS (SELECT DISTINCT loan_id, fnd_amt FROM loan_details
  WHERE loan_id IS NOT NULL AND fnd_amt IS NOT NULL),
s AS (SELECT loan_id, sum(loan_funded_amt) AS tot FROM {_INV} GROUP BY loan_id),
c AS (SELECT l.loan_id, l.fnd_amt, coalesce(s.tot, 0) AS investor_total,
  CASE WHEN l.fnd_amt = 0 THEN NULL ELSE coalesce(s.tot, 0) / l.fnd_amt END AS coverage
  FROM l LEFT JOIN s ON s.loan_id = l.loan_id)
SELECT *, CASE WHEN coverage < 0.99 THEN 'under' WHEN coverage > 1.01 THEN 'over'
               WHEN coverage IS NOT NULL THEN 'full' END AS status FROM c"""

TOP_INVESTORS_BY_COUNTRY_SQL = f"""WITH p AS (SELECT investor_id, sum(loan_funded_amt) AS funded_total,
  max(country) AS country FROM {_INV} WHERE investor_id IS NOT NULL GROUP BY investor_id),
r AS (SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY funded_total DESC NULLS LAST,
  investor_id) AS INTEGER) AS rank, investor_id, funded_total FROM p WHERE country IS NOT NULL)
SELECT * FROM r WHERE rank <= 5"""

INVESTOR_ORPHAN_SHARES_SQL = """SELECT investor_loan_id, loan_id, investor_id, loan_funded_amt, load_date
FROM loan_investors i WHERE i.loan_id IS NULL
  OR NOT EXISTS (SELECT 1 FROM loan_details l WHERE l.loan_id = i.loan_id)"""

INVESTOR_PROFILE_COUNTS_SQL = f"""SELECT country, state, investor_type, count(DISTINCT investor_id) AS investors,
  count(*) AS shares, sum(loan_funded_amt) AS funded_total FROM {_INV} GROUP BY country, state, investor_type"""

# Loans, accounts, payments -----------------------------------------------------------

PAYMENT_SCHEDULE_SQL = """WITH b AS (SELECT DISTINCT loan_id, term, installment, issue_date FROM loan_details
  WHERE loan_id IS NOT NULL AND installment IS NOT NULL AND issue_date IS NOT NULL
    AND trim(term) IN ('36 months', '60 months'))
SELECT loan_id, CAST(k AS INTEGER) AS instalment_no, CAST(issue_date + to_months(k) AS DATE) AS due_date,
  installment AS amount
FROM b, generate_series(1, CASE WHEN trim(term) = '36 months' THEN 36 ELSE 60 END) g(k)"""

PAYMENT_RECENCY_SQL = """WITH p AS (SELECT DISTINCT * FROM loan_payment
  WHERE load_date = (SELECT max(load_date) FROM loan_payment)),
x AS (SELECT loan_id, latest_transaction_id, CAST(load_date - last_pymnt_d AS INTEGER) AS days_since FROM p)
SELECT *, CASE WHEN days_since IS NULL THEN 'unknown' WHEN days_since < 0 THEN 'future'
  WHEN days_since <= 30 THEN '0-30' WHEN days_since <= 90 THEN '31-90' WHEN days_since <= 365 THEN '91-365'
  ELSE '366+' END AS bucket FROM x"""

HARDSHIP_SUMMARY_SQL = """SELECT hardship_flag, hardship_type, count(DISTINCT loan_id) AS loans,
  avg(hardship_amount) AS avg_hardship_amount, sum(total_rec_late_fee) AS late_fee_total
FROM (SELECT DISTINCT * EXCLUDE (load_date) FROM loan_defaulters) GROUP BY hardship_flag, hardship_type"""

EMPLOYMENT_LENGTH_PROFILE_SQL = """SELECT
  TRY_CAST(trim(regexp_replace(emp_length, '[^0-9]', ' ', 'g')) AS INTEGER) AS employee_experience,
  count(*) AS accounts, avg(annual_inc) AS avg_income FROM account_details GROUP BY 1"""

LOAN_TO_INCOME_BANDS_SQL = """WITH j AS (SELECT l.loan_id,
  CASE WHEN l.fnd_amt IS NULL OR a.annual_inc IS NULL OR a.annual_inc <= 0 THEN NULL
       ELSE l.fnd_amt / CAST(a.annual_inc AS DOUBLE) END AS ratio
  FROM (SELECT DISTINCT loan_id, fnd_amt FROM loan_details) l
  JOIN (SELECT DISTINCT loan_id, annual_inc FROM account_details) a ON a.loan_id = l.loan_id)
SELECT CASE WHEN ratio IS NULL THEN 'unknown' WHEN ratio < 0.1 THEN '<0.1' WHEN ratio < 0.25 THEN '0.1-0.25'
  WHEN ratio < 0.5 THEN '0.25-0.5' ELSE '>=0.5' END AS band,
  count(DISTINCT loan_id) AS loans, avg(ratio) AS avg_ratio FROM j GROUP BY 1"""

JOINT_APPLICATION_SUMMARY_SQL = """SELECT application_type, count(*) AS accounts, avg(annual_inc) AS avg_income,
  avg(TRY_CAST(trim(annual_inc_joint) AS DOUBLE)) AS avg_joint_income FROM account_details GROUP BY 1"""

MONTHLY_ISSUANCE_SQL = """WITH t AS (SELECT DISTINCT loan_id, issue_date, fnd_amt, interest FROM loan_details
  WHERE loan_id IS NOT NULL AND issue_date IS NOT NULL)
SELECT CAST(date_trunc('month', issue_date) AS DATE) AS issue_month, count(DISTINCT loan_id) AS loans,
  sum(fnd_amt) AS funded_total, avg(TRY_CAST(trim(replace(interest, '%', '')) AS DOUBLE)) AS avg_rate
FROM t GROUP BY 1"""

STATUS_MIX_BY_GRADE_SQL = """SELECT a.grade, l.loan_status, count(DISTINCT l.loan_id) AS loans
FROM (SELECT DISTINCT loan_id, loan_status FROM loan_details) l
JOIN (SELECT DISTINCT loan_id, grade FROM account_details) a ON a.loan_id = l.loan_id GROUP BY 1, 2"""

INTEREST_BY_TERM_GRADE_SQL = """WITH j AS (SELECT l.loan_id, a.grade,
  TRY_CAST(nullif(regexp_replace(l.term, '[^0-9]', '', 'g'), '') AS INTEGER) AS term_months,
  TRY_CAST(trim(replace(l.interest, '%', '')) AS DOUBLE) AS rate
  FROM (SELECT DISTINCT loan_id, term, interest FROM loan_details) l
  JOIN (SELECT DISTINCT loan_id, grade FROM account_details) a ON a.loan_id = l.loan_id)
SELECT term_months, grade, count(DISTINCT loan_id) AS loans, avg(rate) AS avg_rate, max(rate) AS max_rate
FROM j GROUP BY 1, 2"""

CHARGE_OFF_RATE_BY_STATE_SQL = """WITH j AS (SELECT c.country, c.state, l.loan_id, l.loan_status
  FROM (SELECT DISTINCT loan_id, mem_id, loan_status FROM loan_details) l
  JOIN (SELECT DISTINCT mem_id, country, state FROM loan_customer_data) c ON c.mem_id = l.mem_id)
SELECT country, state, count(DISTINCT loan_id) AS loans,
  count(DISTINCT CASE WHEN lower(trim(loan_status)) = 'charged off' THEN loan_id END) AS charged_off,
  CASE WHEN count(DISTINCT loan_id) = 0 THEN NULL ELSE
    count(DISTINCT CASE WHEN lower(trim(loan_status)) = 'charged off' THEN loan_id END) / count(DISTINCT loan_id) END
    AS charge_off_rate
FROM j GROUP BY 1, 2"""

MEMBER_LOAN_PROFILE_SQL = """WITH ml AS (SELECT DISTINCT mem_id, loan_id FROM loan_details WHERE mem_id IS NOT NULL),
m AS (SELECT mem_id, count(DISTINCT loan_id) AS loans FROM ml GROUP BY mem_id),
bp AS (SELECT loan_id, max(total_pymnt_rec) AS best FROM loan_payment GROUP BY loan_id)
SELECT m.mem_id, m.loans,
  (SELECT count(DISTINCT acc_id) FROM account_details a WHERE a.mem_id = m.mem_id) AS accounts,
  (SELECT sum(CAST(bp.best AS DOUBLE)) FROM ml JOIN bp ON bp.loan_id = ml.loan_id WHERE ml.mem_id = m.mem_id) AS repaid,
  (SELECT count(DISTINCT i.investor_loan_id) FROM loan_investors i JOIN ml ON ml.loan_id = i.loan_id
     WHERE ml.mem_id = m.mem_id) AS investor_shares,
  EXISTS (SELECT 1 FROM loan_customer_data c WHERE c.mem_id = m.mem_id) AS has_customer
FROM m"""

# Current state and history -----------------------------------------------------------

LOAN_CURRENT_STATE_SQL = """SELECT DISTINCT * FROM loan_details x WHERE loan_id IS NOT NULL
  AND load_date = (SELECT max(load_date) FROM loan_details y WHERE y.loan_id = x.loan_id)"""

CUSTOMER_CURRENT_STATE_SQL = """SELECT DISTINCT * FROM loan_customer_data x WHERE cust_id IS NOT NULL
  AND load_date = (SELECT max(load_date) FROM loan_customer_data y WHERE y.cust_id = x.cust_id)"""

PAYMENT_LATEST_SNAPSHOT_SQL = """WITH r AS (SELECT *, max(coalesce(last_pymnt_d, DATE '0001-01-01'))
  OVER (PARTITION BY loan_id) AS best_pay FROM loan_payment WHERE loan_id IS NOT NULL),
s AS (SELECT * FROM r WHERE coalesce(last_pymnt_d, DATE '0001-01-01') = best_pay),
t AS (SELECT *, max(load_date) OVER (PARTITION BY loan_id) AS best_load FROM s)
SELECT DISTINCT * EXCLUDE (best_pay, best_load) FROM t WHERE load_date = best_load"""


def _type2(table: str, key: str, value: str) -> str:
    return f"""WITH d AS (SELECT {key}, load_date, max({value}) AS v FROM {table}
  WHERE {key} IS NOT NULL GROUP BY {key}, load_date),
s AS (SELECT *, lag(v) OVER (PARTITION BY {key} ORDER BY load_date) AS pv,
  row_number() OVER (PARTITION BY {key} ORDER BY load_date) AS rn FROM d),
st AS (SELECT {key}, v, load_date FROM s WHERE rn = 1 OR v IS DISTINCT FROM pv)
SELECT {key}, v AS {value}, load_date AS valid_from,
  lead(load_date) OVER (PARTITION BY {key} ORDER BY load_date) AS valid_to,
  lead(load_date) OVER (PARTITION BY {key} ORDER BY load_date) IS NULL AS is_current FROM st"""


LOAN_STATUS_HISTORY_SQL = _type2("loan_details", "loan_id", "loan_status")
PREMIUM_STATUS_HISTORY_SQL = _type2("loan_customer_data", "cust_id", "prm_status")

VINTAGE_CHARGE_OFF_RATES_SQL = """WITH l AS (SELECT CAST(date_trunc('month', issue_date) AS DATE) AS vintage, loan_id,
  bool_or(lower(trim(loan_status)) IN ('fully paid', 'charged off')) AS closed,
  bool_or(lower(trim(loan_status)) = 'charged off') AS co
  FROM loan_details WHERE loan_id IS NOT NULL AND issue_date IS NOT NULL GROUP BY 1, 2)
SELECT vintage, count(*) AS loans, count(*) FILTER (WHERE closed) AS closed,
  count(*) FILTER (WHERE co) AS charged_off,
  CASE WHEN count(*) FILTER (WHERE closed) = 0 THEN NULL
       ELSE count(*) FILTER (WHERE co) / count(*) FILTER (WHERE closed) END AS charge_off_rate
FROM l GROUP BY vintage"""

STATUS_ROLL_RATES_SQL = f"""WITH h AS ({LOAN_STATUS_HISTORY_SQL}),
m AS (SELECT a.loan_status AS from_status, b.loan_status AS to_status FROM h a
  JOIN h b ON a.loan_id = b.loan_id AND a.valid_to = b.valid_from),
c AS (SELECT from_status, to_status, count(*) AS transitions FROM m GROUP BY ALL)
SELECT from_status, to_status, transitions,
  transitions / sum(transitions) OVER (PARTITION BY from_status) AS share FROM c"""

PAYMENT_DELINQUENCY_LADDER_SQL = f"""WITH d AS (SELECT max(load_date) AS d FROM loan_payment),
snap AS ({PAYMENT_LATEST_SNAPSHOT_SQL.replace("FROM loan_payment WHERE loan_id IS NOT NULL",
                                               "FROM loan_payment WHERE loan_id IS NOT NULL AND load_date <= (SELECT max(load_date) FROM loan_payment)")}),
x AS (SELECT loan_id,
  CASE WHEN next_pymnt_d IS NULL THEN 'closed'
       WHEN greatest((SELECT d FROM d) - next_pymnt_d, 0) <= 0 THEN 'current'
       WHEN greatest((SELECT d FROM d) - next_pymnt_d, 0) <= 30 THEN '1-30'
       WHEN greatest((SELECT d FROM d) - next_pymnt_d, 0) <= 60 THEN '31-60'
       WHEN greatest((SELECT d FROM d) - next_pymnt_d, 0) <= 90 THEN '61-90' ELSE '90+' END AS band,
  greatest(coalesce(funded_amnt_inv, 0) - coalesce(CAST(total_pymnt_rec AS DOUBLE), 0), 0) AS owed FROM snap)
SELECT band, count(DISTINCT loan_id) AS loans, sum(owed) AS outstanding FROM x GROUP BY band"""

INVESTOR_CONCENTRATION_SQL = """WITH per AS (SELECT load_date, investor_id, sum(loan_funded_amt) AS amt FROM loan_investors
  WHERE investor_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY load_date ORDER BY amt DESC NULLS LAST, investor_id) AS rk FROM per),
lead AS (SELECT load_date, sum(CASE WHEN rk = 1 THEN amt END) AS top1, sum(amt) AS topn FROM r WHERE rk <= 10 GROUP BY ALL),
tot AS (SELECT load_date, sum(loan_funded_amt) AS funded_total FROM loan_investors GROUP BY ALL)
SELECT t.load_date, t.funded_total,
  CASE WHEN t.funded_total > 0 THEN l.top1 / t.funded_total END AS largest_share,
  CASE WHEN t.funded_total > 0 THEN l.topn / t.funded_total END AS top10_share
FROM tot t LEFT JOIN lead l ON l.load_date = t.load_date"""

# Every load date scored against its own snapshot: each CTE keeps load_date and
# every join also matches it.
def _newest(feed: str, order: str, key: str = "loan_id") -> str:
    """The newest row of each loan (or other ``key``) in a feed; ties go to the greatest row."""
    columns = {
        "loan_details": "mem_id acc_id loan_amt fnd_amt term interest installment issue_date loan_status purpose title disbursement_method",
        "account_details": "acc_id mem_id grade sub_grade emp_title emp_length home_ownership annual_inc verification_status tot_hi_cred_lim application_type annual_inc_joint verification_status_joint",
        "loan_defaulters": "mem_id def_id delinq_2yrs delinq_amnt pub_rec pub_rec_bankruptcies inq_last_6mths total_rec_late_fee hardship_flag hardship_type hardship_length hardship_amount",
        "loan_customer_data": "cust_id fst_name lst_name prm_status age state country",
        "loan_payment": "mem_id latest_transaction_id funded_amnt_inv total_pymnt_rec installment last_pymnt_amnt next_pymnt_d pymnt_method",
    }[feed].split()
    by = ", ".join(f"{c} DESC NULLS LAST" for c in [*order.split(), *columns])
    known = "loan_id <> 'null'" if key == "loan_id" else f"{key} IS NOT NULL"
    return f"SELECT * FROM {feed} WHERE {known} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {by}) = 1"


def _label(c: str) -> str:
    return f"nullif(nullif(upper(trim({c}, ' ')), ''), 'NULL')"


LOAN_BOOK_SQL = f"""SELECT loan_id, l.mem_id, l.issue_date, l.fnd_amt AS funded_amount,
  TRY_CAST(replace(replace(l.term, 'months', ''), ' ', '') AS INTEGER) AS term_months,
  TRY_CAST(replace(replace(l.interest, '%', ''), ' ', '') AS DOUBLE) AS interest_rate,
  {_label("l.loan_status")} AS loan_status, {_label("l.purpose")} AS purpose,
  {_label("a.grade")} AS grade, {_label("a.home_ownership")} AS home_ownership, a.annual_inc AS annual_income,
  d.delinq_2yrs, p.total_pymnt_rec AS total_paid, p.last_pymnt_d AS last_payment_date
FROM ({_newest("loan_details", "load_date")}) l
LEFT JOIN ({_newest("account_details", "load_date")}) a USING (loan_id)
LEFT JOIN ({_newest("loan_defaulters", "load_date")}) d USING (loan_id)
LEFT JOIN ({_newest("loan_payment", "last_pymnt_d load_date")}) p USING (loan_id)"""

LOAN_OUTLIERS_SQL = f"""WITH book AS ({LOAN_BOOK_SQL}),
m AS (SELECT loan_id, 'funded_amount' AS measure, grade, funded_amount AS value FROM book
  UNION ALL SELECT loan_id, 'interest_rate', grade, interest_rate FROM book
  UNION ALL SELECT loan_id, 'annual_income', grade, CAST(annual_income AS DOUBLE) FROM book),
q AS (SELECT grade, measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM m GROUP BY ALL)
SELECT loan_id, m.measure, m.grade, value, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
FROM m JOIN q ON m.grade IS NOT DISTINCT FROM q.grade AND m.measure = q.measure
WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)"""

EXPECTED_LOSS_BY_GRADE_SQL = f"""WITH book AS ({LOAN_BOOK_SQL}),
b AS (SELECT grade, coalesce(funded_amount, 0) AS funded,
    greatest(coalesce(funded_amount, 0) - coalesce(CAST(total_paid AS DOUBLE), 0), 0) AS gap,
    CASE loan_status WHEN 'CHARGED OFF' THEN 'lost' WHEN 'FULLY PAID' THEN 'paid' ELSE 'open' END AS state FROM book),
g AS (SELECT grade, count(*) FILTER (state = 'open') AS open_loans, count(*) FILTER (state <> 'open') AS closed_loans,
    count(*) FILTER (state = 'lost') AS charged_off_loans,
    sum(gap) FILTER (state = 'lost') / nullif(sum(funded) FILTER (state = 'lost'), 0) AS loss_severity,
    coalesce(sum(gap) FILTER (state = 'open'), 0) AS open_exposure FROM b GROUP BY grade)
SELECT grade, open_loans, closed_loans, charged_off_loans,
  charged_off_loans / nullif(closed_loans, 0) AS charge_off_rate, loss_severity, open_exposure,
  open_exposure * (charged_off_loans / nullif(closed_loans, 0)) * loss_severity AS expected_loss FROM g"""

INVESTOR_RETURNS_SQL = """WITH s AS (SELECT DISTINCT * EXCLUDE (load_date) FROM loan_investors),
l AS (SELECT loan_id, max(fnd_amt) AS funded, bool_or(lower(trim(loan_status, ' ')) = 'charged off') AS lost
  FROM loan_details GROUP BY loan_id),
p AS (SELECT loan_id, CAST(max(total_pymnt_rec) AS DOUBLE) AS repaid FROM loan_payment GROUP BY loan_id),
j AS (SELECT investor_id, coalesce(loan_funded_amt, 0) AS amt, funded, repaid, coalesce(lost, false) AS lost,
    coalesce(funded > 0 AND repaid IS NOT NULL, false) AS traced
  FROM s LEFT JOIN l USING (loan_id) LEFT JOIN p USING (loan_id))
SELECT investor_id, sum(amt) AS invested, coalesce(sum(amt) FILTER (NOT traced), 0) AS untraced,
  coalesce(sum(amt / funded * repaid) FILTER (traced), 0) AS received, coalesce(sum(amt) FILTER (lost), 0) AS charged_off,
  coalesce(sum(amt / funded * repaid) FILTER (traced), 0) / nullif(sum(amt) FILTER (traced), 0) AS return_ratio
FROM j GROUP BY investor_id"""

RECOVERY_ON_CHARGED_OFF_SQL = """WITH l AS (SELECT loan_id, max(fnd_amt) AS funded, date_trunc('month', min(issue_date)) AS issue_month,
    min(load_date) FILTER (lower(trim(loan_status, ' ')) = 'charged off') AS lost_on
  FROM loan_details WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING lost_on IS NOT NULL),
r AS (SELECT l.loan_id, issue_month, funded, CAST(max(total_pymnt_rec) AS DOUBLE) AS repaid
  FROM l LEFT JOIN loan_payment p ON p.loan_id = l.loan_id AND p.load_date <= lost_on GROUP BY ALL)
SELECT CAST(issue_month AS DATE) AS issue_month, count(*) AS loans,
  count(*) FILTER (funded IS NULL OR repaid IS NULL) AS loans_unknown,
  coalesce(sum(funded) FILTER (repaid IS NOT NULL), 0) AS funded_total,
  coalesce(sum(repaid) FILTER (funded IS NOT NULL), 0) AS repaid_total,
  coalesce(sum(repaid) FILTER (funded IS NOT NULL), 0) / nullif(sum(funded) FILTER (repaid IS NOT NULL), 0) AS repaid_share
FROM r GROUP BY issue_month"""

REPEAT_BORROWING_COHORTS_SQL = """WITH l AS (SELECT mem_id, loan_id, date_trunc('month', min(issue_date)) AS m FROM loan_details
  WHERE mem_id <> 'null' AND loan_id <> 'null' AND issue_date IS NOT NULL GROUP BY ALL),
f AS (SELECT *, min(m) OVER (PARTITION BY mem_id) AS first FROM l),
c AS (SELECT first, date_diff('month', first, m) AS later, count(DISTINCT mem_id) AS members, count(*) AS loans FROM f GROUP BY ALL)
SELECT CAST(first AS DATE) AS first_month, CAST(later AS INTEGER) AS months_later, members, loans,
  members / max(members) FILTER (later = 0) OVER (PARTITION BY first) AS retention FROM c"""

_FEED_DAYS = """arrived AS (
  SELECT DISTINCT CAST(modification_time AS DATE) AS d, left(file, length(file) - 4) AS feed
  FROM (SELECT modification_time, regexp_extract(path, '[^/]*$') AS file FROM feed_files) WHERE lower(file) LIKE '%.csv'),
seen AS (SELECT d, feed, false AS done FROM arrived
  UNION ALL SELECT run_date, notebook_name, status = 'completed' FROM run_ledger)"""

MISSING_FEED_DAYS_SQL = f"""WITH {_FEED_DAYS},
grid AS (SELECT feed, CAST(day AS DATE) AS day
  FROM (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS day FROM seen),
       (SELECT unnest(['loan_customer_data', 'account_details', 'loan_details', 'loan_defaulters', 'loan_payment', 'loan_investors']) AS feed)),
state AS (SELECT g.feed, g.day, CASE WHEN bool_or(s.done) THEN 'fine' WHEN count(s.d) > 0 THEN 'not_loaded' ELSE 'not_arrived' END AS reason
  FROM grid g LEFT JOIN seen s ON s.d = g.day AND s.feed = g.feed GROUP BY ALL),
runs AS (SELECT *, sum(CASE WHEN reason = before THEN 0 ELSE 1 END) OVER (PARTITION BY feed ORDER BY day) AS run
  FROM (SELECT *, lag(reason) OVER (PARTITION BY feed ORDER BY day) AS before FROM state))
SELECT feed, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days, reason
FROM runs WHERE reason <> 'fine' GROUP BY feed, run, reason"""

PORTFOLIO_OVER_TIME_SQL = """WITH days AS (SELECT DISTINCT load_date AS as_of FROM loan_details),
known AS (SELECT d.as_of, l.*, rank() OVER (PARTITION BY d.as_of, l.loan_id ORDER BY l.load_date DESC) AS age
  FROM days d JOIN loan_details l ON l.load_date <= d.as_of WHERE l.loan_id IS NOT NULL),
loans AS (SELECT as_of, loan_id, max(nullif(nullif(upper(trim(loan_status)), ''), 'NULL')) AS loan_status, max(fnd_amt) AS amount
  FROM known WHERE age = 1 GROUP BY as_of, loan_id)
SELECT as_of, loan_status, count(*) AS loans, coalesce(sum(amount), 0) AS funded_total FROM loans GROUP BY as_of, loan_status"""

INVESTOR_CASH_FORECAST_SQL = f"""WITH book AS ({LOAN_BOOK_SQL}),
l AS (SELECT b.loan_id, b.issue_date, b.term_months, b.funded_amount, CAST(n.installment AS DOUBLE) AS installment
  FROM book b JOIN ({_newest("loan_details", "load_date")}) n USING (loan_id)
  WHERE coalesce(b.loan_status, '') NOT IN ('FULLY PAID', 'CHARGED OFF') AND term_months IN (36, 60)
    AND b.issue_date IS NOT NULL AND n.installment IS NOT NULL AND funded_amount > 0),
due AS (SELECT *, CAST(issue_date + to_months(CAST(n AS INTEGER)) AS DATE) AS day
  FROM (SELECT *, unnest(generate_series(1, term_months)) AS n FROM l)),
s AS (SELECT DISTINCT * EXCLUDE (load_date) FROM loan_investors)
SELECT investor_id, CAST(date_trunc('month', day) AS DATE) AS due_month, count(DISTINCT loan_id) AS loans,
  sum(coalesce(loan_funded_amt, 0) / funded_amount * installment) AS expected_amount
FROM s JOIN due USING (loan_id) WHERE day > (SELECT max(load_date) FROM loan_details) GROUP BY ALL"""

ANONYMISED_LOAN_RELEASE_SQL = f"""WITH book AS ({LOAN_BOOK_SQL}),
c AS (SELECT mem_id, country, state, CASE WHEN age BETWEEN 18 AND 25 THEN 'Youngsters' WHEN age BETWEEN 26 AND 35 THEN 'Working class'
    WHEN age BETWEEN 36 AND 45 THEN 'Middle Age' ELSE 'Senior Citizens' END AS age_range
  FROM ({_newest("loan_customer_data", "load_date", "mem_id")})),
l AS (SELECT b.*, country, state, age_range, coalesce('m' || b.mem_id, '') AS member FROM book b LEFT JOIN c ON b.mem_id = c.mem_id),
one AS (SELECT country, state, age_range, count(DISTINCT member) >= 10 AS fine FROM l GROUP BY ALL),
l1 AS (SELECT l.*, fine FROM l JOIN one ON (l.country, l.state, l.age_range) IS NOT DISTINCT FROM (one.country, one.state, one.age_range)),
two AS (SELECT country, age_range, count(DISTINCT member) >= 10 AS wide FROM l1 WHERE NOT fine GROUP BY ALL),
l2 AS (SELECT l1.*, NOT fine AND coalesce(wide, false) AS wide FROM l1
  LEFT JOIN two ON (l1.country, l1.age_range) IS NOT DISTINCT FROM (two.country, two.age_range))
SELECT CAST(date_trunc('month', issue_date) AS DATE) AS issue_month, funded_amount, term_months, interest_rate, loan_status, purpose, grade,
  CASE WHEN fine OR wide THEN country ELSE '*' END AS country, CASE WHEN fine THEN state ELSE '*' END AS state,
  CASE WHEN fine OR wide THEN age_range ELSE '*' END AS age_range
FROM l2 WHERE fine OR wide OR (SELECT count(DISTINCT member) >= 10 FROM l2 WHERE NOT fine AND NOT wide)"""

REFERENCE_SQL = {
    "investor_cash_forecast": INVESTOR_CASH_FORECAST_SQL,
    "anonymised_loan_release": ANONYMISED_LOAN_RELEASE_SQL,
    "loan_book": LOAN_BOOK_SQL,
    "loan_outliers": LOAN_OUTLIERS_SQL,
    "expected_loss_by_grade": EXPECTED_LOSS_BY_GRADE_SQL,
    "investor_returns": INVESTOR_RETURNS_SQL,
    "recovery_on_charged_off": RECOVERY_ON_CHARGED_OFF_SQL,
    "repeat_borrowing_cohorts": REPEAT_BORROWING_COHORTS_SQL,
    "customer_counts": CUSTOMER_COUNTS_SQL,
    "premium_counts": PREMIUM_COUNTS_SQL,
    "premium_percentage": PREMIUM_PERCENTAGE_SQL,
    "publish_customer_summaries": PREMIUM_PERCENTAGE_SQL,
    "average_age": AVERAGE_AGE_SQL,
    "premium_percentage_snapshot": PREMIUM_PERCENTAGE_SNAPSHOT_SQL,
    "state_customer_dashboard": STATE_CUSTOMER_DASHBOARD_SQL,
    "feed_status": FEED_STATUS_SQL,
    "pending_feeds": PENDING_FEEDS_SQL,
    "upsert_ledger": UPSERT_LEDGER_SQL,
    "daily_feed_load": DAILY_FEED_LOAD_SQL,
    "feed_arrival_audit": FEED_ARRIVAL_AUDIT_SQL,
    "loan_reload_duplicates": LOAN_RELOAD_DUPLICATES_SQL,
    "load_date_row_counts": LOAD_DATE_ROW_COUNTS_SQL,
    "feed_validation_report": FEED_VALIDATION_REPORT_SQL,
    "surrogate_key_collisions": SURROGATE_KEY_COLLISIONS_SQL,
    "orphan_member_records": ORPHAN_MEMBER_RECORDS_SQL,
    "quarantine_invalid_loans": QUARANTINE_INVALID_LOANS_SQL,
    "ingest_customer_feed": INGEST_CUSTOMER_FEED_SQL,
    "ingest_account_feed": INGEST_ACCOUNT_FEED_SQL,
    "ingest_loan_feed": INGEST_LOAN_FEED_SQL,
    "rerun_feed_load": RERUN_FEED_LOAD_SQL,
    "ingest_defaulter_feed": INGEST_DEFAULTER_FEED_SQL,
    "ingest_payment_feed": INGEST_PAYMENT_FEED_SQL,
    "ingest_investor_feed": INGEST_INVESTOR_FEED_SQL,
    "investor_exposure": INVESTOR_EXPOSURE_SQL,
    "loan_funding_coverage": LOAN_FUNDING_COVERAGE_SQL,
    "top_investors_by_country": TOP_INVESTORS_BY_COUNTRY_SQL,
    "investor_orphan_shares": INVESTOR_ORPHAN_SHARES_SQL,
    "investor_profile_counts": INVESTOR_PROFILE_COUNTS_SQL,
    "payment_schedule": PAYMENT_SCHEDULE_SQL,
    "payment_recency": PAYMENT_RECENCY_SQL,
    "hardship_summary": HARDSHIP_SUMMARY_SQL,
    "employment_length_profile": EMPLOYMENT_LENGTH_PROFILE_SQL,
    "loan_to_income_bands": LOAN_TO_INCOME_BANDS_SQL,
    "joint_application_summary": JOINT_APPLICATION_SUMMARY_SQL,
    "monthly_issuance": MONTHLY_ISSUANCE_SQL,
    "status_mix_by_grade": STATUS_MIX_BY_GRADE_SQL,
    "interest_by_term_grade": INTEREST_BY_TERM_GRADE_SQL,
    "charge_off_rate_by_state": CHARGE_OFF_RATE_BY_STATE_SQL,
    "member_loan_profile": MEMBER_LOAN_PROFILE_SQL,
    "missing_feed_days": MISSING_FEED_DAYS_SQL,
    "portfolio_over_time": PORTFOLIO_OVER_TIME_SQL,
    "loan_current_state": LOAN_CURRENT_STATE_SQL,
    "customer_current_state": CUSTOMER_CURRENT_STATE_SQL,
    "payment_latest_snapshot": PAYMENT_LATEST_SNAPSHOT_SQL,
    "loan_status_history": LOAN_STATUS_HISTORY_SQL,
    "premium_status_history": PREMIUM_STATUS_HISTORY_SQL,
    "vintage_charge_off_rates": VINTAGE_CHARGE_OFF_RATES_SQL,
    "status_roll_rates": STATUS_ROLL_RATES_SQL,
    "payment_delinquency_ladder": PAYMENT_DELINQUENCY_LADDER_SQL,
    "investor_concentration": INVESTOR_CONCENTRATION_SQL,
}
