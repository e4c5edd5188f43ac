"""Scores computed from metrics: freshness, weighted quality score, safe percentages."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the four table-level scores in the overall quality score.
SCORE_WEIGHTS = {
    "completeness_score": 0.5,
    "uniqueness_score": 0.2,
    "ref_integrity_score": 0.2,
    "freshness_score": 0.1,
}

# A day of age costs 0.27 points of freshness.
FRESHNESS_DECAY_PER_DAY = 0.0027

CATALOG_DATE_FORMAT = "dd/MM/yyyy"


def as_date_literal(value) -> Column:
    """A DATE literal from a date, datetime or ``yyyy-MM-dd`` text."""
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(str(value)))


def parse_catalog_date(c: Column) -> Column:
    """Catalog change dates are ``dd/MM/yyyy`` text; anything else becomes NULL."""
    return F.try_to_date(c, CATALOG_DATE_FORMAT)


def days_since(as_of, c: Column) -> Column:
    """Calendar days from the date of ``c`` to ``as_of`` (negative when ``c`` is later)."""
    return F.datediff(as_date_literal(as_of), F.to_date(c))


def freshness_score(days: Column) -> Column:
    """100 × (1 − 0.0027 × days), replaced by 0 when negative and never capped above.

    ``greatest`` would turn a NULL age into 0, so the floor is an explicit CASE.
    """
    s = F.lit(100.0) * (F.lit(1.0) - F.lit(FRESHNESS_DECAY_PER_DAY) * days.cast("double"))
    return F.when(s < 0, F.lit(0.0)).otherwise(s)


def weighted_score(scores: dict[str, Column], weights: dict[str, float] = SCORE_WEIGHTS) -> Column:
    """Weighted mean of the non-NULL scores with the weights renormalised; NULL if all are NULL."""
    num = None
    den = None
    for name, w in weights.items():
        s = scores[name].cast("double")
        term = F.coalesce(s * F.lit(w), F.lit(0.0))
        wt = F.when(s.isNotNull(), F.lit(w)).otherwise(F.lit(0.0))
        num = term if num is None else num + term
        den = wt if den is None else den + wt
    return F.when(den > 0, num / den)


def pct(part: Column, whole: Column) -> Column:
    """100 × part / whole, NULL when whole is 0 or NULL."""
    return F.when(whole > 0, F.lit(100.0) * part.cast("double") / whole.cast("double"))


def pct_or_zero(part: Column, whole: Column) -> Column:
    """100 × part / whole, 0 when whole is 0 (ratios over non-NULL counts)."""
    return F.coalesce(pct(part, whole), F.lit(0.0))


def round_half_up(c: Column, digits: int = 2) -> Column:
    """Round half up on the decimal value (Spark's ``round`` is HALF_UP on decimals)."""
    return F.round(c.cast("decimal(38,18)"), digits).cast("double")
