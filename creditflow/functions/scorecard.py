"""The borrower scorecard: eleven point rules, three weights and grade bands.

Amounts and counts are judged by bands, texts by what they contain; the tables
below hold both.  An unexpected value has no points (NULL), and a NULL rule makes
the weighted score NULL, which is how unscorable rows are surfaced instead of
being silently defaulted.

Each rule is handed to Spark as one SQL expression, so building a scoring plan
costs a few calls into the JVM rather than one per branch.  Weights are exact decimals so a score carries
at most four decimal places and grading compares exact values.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scorecard:
    """Points, weights and grade bands of the scorecard.

    Point levels from worst to best: unacceptable, very bad, bad, good,
    very good, excellent.
    """

    unacceptable: int = 0
    very_bad: int = 100
    bad: int = 250
    good: int = 500
    very_good: int = 650
    excellent: int = 800
    payment_weight: Decimal = Decimal("0.20")
    default_weight: Decimal = Decimal("0.45")
    financial_weight: Decimal = Decimal("0.35")
    # Grade thresholds documented for the final score (A above the first, ...,
    # E above the last, F otherwise).
    documented_bands: tuple[int, int, int, int, int] = (2500, 2000, 1500, 1000, 750)
    grades: tuple[str, ...] = ("A", "B", "C", "D", "E", "F")
    # Sub-grade 1..5 multiplies the grade's base points by these factors.
    subgrade_factors: tuple[Decimal, ...] = (
        Decimal("1"),
        Decimal("0.80"),
        Decimal("0.60"),
        Decimal("0.40"),
        Decimal("0.20"),
    )

    @property
    def coded_bands(self) -> tuple[int, int, int, int, int]:
        """Grade thresholds the scoring job applies: the point levels themselves."""
        return (self.very_good, self.good, self.bad, self.very_bad, self.unacceptable)


DEFAULT_CARD = Scorecard()


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _number(name: str) -> str:
    return f"CAST({_q(name)} AS DOUBLE)"


def _case(branches, otherwise=None) -> str:
    body = " ".join(f"WHEN {cond} THEN {value}" for cond, value in branches)
    tail = f" ELSE {otherwise}" if otherwise is not None else ""
    return f"CASE {body}{tail} END"


@dataclass(frozen=True)
class Bands:
    """Upper ends of value bands in rising order, each with its point level.

    An end is (limit, level), or (limit, level, "<") where the limit itself
    belongs to the next band.  ``beyond`` is the level above the last end.
    """

    ends: tuple[tuple, ...]
    beyond: str

    def sql(self, value: str, card: Scorecard, unit: str | None = None) -> str:
        """Points of ``value``, with limits counted in ``unit``; NULL if either is NULL."""
        steps = [(f"{value} IS NULL" + (f" OR {unit} IS NULL" if unit else ""), "NULL")]
        for limit, level, *how in self.ends:
            end = f"{unit} * {limit}D" if unit else str(limit)
            steps.append((f"{value} {how[0] if how else '<='} {end}", getattr(card, level)))
        return _case(steps, getattr(card, self.beyond))


#: Last payment in instalments.
LAST_PAYMENT = Bands(((0.5, "very_bad", "<"), (1, "bad", "<"), (1, "good"), (1.5, "very_good")), "excellent")
#: Funded amount in total credit limits.
CREDIT_LIMIT = Bands(((0.1, "excellent"), (0.2, "very_good"), (0.3, "good"), (0.5, "bad"), (0.7, "very_bad")), "unacceptable")
#: Delinquencies, bankruptcies or enquiries; public records beyond five are judged less harshly.
INCIDENTS = Bands(((0, "excellent"), (2, "bad"), (5, "very_bad")), "unacceptable")
PUBLIC_RECORDS = Bands(INCIDENTS.ends, "very_bad")

#: Parts of the lower-cased text and their level; the first part found decides.
LOAN_STATUS = {
    "fully paid": "excellent",
    "current": "good",
    "in grace period": "bad",
    "late (16-30 days)": "very_bad",
    "late (31-120 days)": "very_bad",
    "charged off": "unacceptable",
}
HOME_OWNERSHIP = {"own": "excellent", "rent": "good", "mortgage": "bad"}


def last_payment_pts(last: str, installment: str, card: Scorecard = DEFAULT_CARD) -> Column:
    """Band the last payment by the monthly instalment; unknown amounts are unacceptable."""
    points = LAST_PAYMENT.sql(_number(last), card, _number(installment))
    return F.expr(f"coalesce({points}, {card.unacceptable})")


def total_payment_pts(total: str, funded: str, card: Scorecard = DEFAULT_CARD) -> Column:
    """Judge the total repaid: half of what investors funded, less, or nothing.

    A negative total has no points, nor has a total that cannot be compared
    because the funded amount is unknown.
    """
    paid, half = _number(total), f"{_number(funded)} / 2"
    some = f"if({half} IS NULL, NULL, {card.good})"
    return F.expr(_case([(f"{paid} >= {half}", card.very_good), (f"{paid} > 0", some), (f"coalesce({paid}, 0) = 0", card.unacceptable)]))


def _incident_pts(count: str, bands: Bands, card: Scorecard) -> Column:
    """An unknown count is as bad as a very high one; a negative count has no points."""
    worst = getattr(card, bands.beyond)
    return F.expr(f"if({_q(count)} < 0, NULL, coalesce({bands.sql(_q(count), card)}, {worst}))")


def delinq_pts(n: str, card: Scorecard = DEFAULT_CARD) -> Column:
    """Band delinquencies in the last two years."""
    return _incident_pts(n, INCIDENTS, card)


def public_records_pts(n: str, card: Scorecard = DEFAULT_CARD) -> Column:
    """Band public records."""
    return _incident_pts(n, PUBLIC_RECORDS, card)


def public_bankruptcies_pts(n: str, card: Scorecard = DEFAULT_CARD) -> Column:
    """Band public bankruptcies."""
    return _incident_pts(n, INCIDENTS, card)


def enq_pts(n: str, card: Scorecard = DEFAULT_CARD) -> Column:
    """Band credit enquiries in the last six months."""
    return _incident_pts(n, INCIDENTS, card)


def hardship_pts(flag: str, card: Scorecard = DEFAULT_CARD) -> Column:
    """Judge the hardship flag; unknown counts as ``Y``, any other text has no points."""
    return F.expr(f"element_at(map('N', {card.very_good}, 'Y', {card.bad}), coalesce({_q(flag)}, 'Y'))")


def _text_sql(text: str, levels: dict[str, str], card: Scorecard) -> str:
    return _case([(f"contains(lower({text}), '{part}')", getattr(card, level)) for part, level in levels.items()])


def loan_status_pts(status: str, card: Scorecard = DEFAULT_CARD) -> Column:
    """Judge the loan status by what its text contains."""
    return F.expr(_text_sql(_q(status), LOAN_STATUS, card))


def home_pts(ownership: str, card: Scorecard = DEFAULT_CARD) -> Column:
    """Judge home ownership by what its text contains; unknown counts as ``any``."""
    return F.expr(_text_sql(f"coalesce({_q(ownership)}, 'any')", HOME_OWNERSHIP | {"any": "very_bad"}, card))


def credit_limit_pts(funded: str, limit: str, card: Scorecard = DEFAULT_CARD) -> Column:
    """Band the funded amount by the credit limit; multiplying, so a limit of zero needs no care."""
    return F.expr(CREDIT_LIMIT.sql(_number(funded), card, _number(limit)))


# Grade letters with the point level of their sub-grade 1.  F and G share the
# unacceptable level and accept each other's sub-grades.
GRADE_LEVELS = (
    (("A",), "excellent"),
    (("B",), "very_good"),
    (("C",), "good"),
    (("D",), "bad"),
    (("E",), "very_bad"),
    (("F", "G"), "unacceptable"),
)


def _in(col_sql: str, values) -> str:
    return f"{col_sql} IN ({', '.join(repr(v) for v in values)})"


@lru_cache(maxsize=None)
def grade_sql(grade: str, sub_grade: str, card: Scorecard = DEFAULT_CARD) -> str:
    g, sg = _q(grade), _q(sub_grade)
    branches = []
    for letters, level in GRADE_LEVELS:
        base = Decimal(getattr(card, level))
        for k, factor in enumerate(card.subgrade_factors, start=1):
            pts = (base * factor).quantize(Decimal("0.01"))
            cond = f"{_in(g, letters)} AND {_in(sg, [f'{x}{k}' for x in letters])}"
            branches.append((cond, f"CAST({pts} AS DECIMAL(10,2))"))
    return _case(branches)


def grade_pts(grade: str, sub_grade: str, card: Scorecard = DEFAULT_CARD) -> Column:
    """Grade base points times the sub-grade factor, as an exact decimal.

    A sub-grade of another letter (``A`` with ``B1``) matches nothing: NULL.
    """
    return F.expr(grade_sql(grade, sub_grade, card))


@lru_cache(maxsize=None)
def grade_for_sql(score: str, bands: tuple, grades: tuple) -> str:
    s = _q(score)
    branches = [(f"{s} > {threshold}", f"'{letter}'") for threshold, letter in zip(bands, grades)]
    branches.append((f"{s} <= {bands[-1]}", f"'{grades[len(bands)]}'"))
    return _case(branches)


def grade_for(score: str, bands, grades=DEFAULT_CARD.grades) -> Column:
    """Map a score to a letter: above ``bands[0]`` the first grade, and so on.

    The last grade catches every remaining non-NULL score; a NULL score stays
    NULL (no ``ELSE``).
    """
    return F.expr(grade_for_sql(score, tuple(bands), tuple(grades)))
