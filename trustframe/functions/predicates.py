"""Row predicates used to flag individual rows.

Each returns a Boolean Column that is never NULL, so an AND over several flags is a
plain verdict. The NULL policy differs per predicate and is part of its meaning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def not_null(c: Column) -> Column:
    """False on NULL."""
    return c.isNotNull()


def non_negative(c: Column) -> Column:
    """False below zero; NULL passes. NaN counts as non-negative."""
    return F.coalesce(c >= 0, F.lit(True))


def allowed_value(c: Column, values) -> Column:
    """True when the value is listed (exact, case-sensitive); NULL passes.

    NULL list entries are dropped first so they cannot turn the test into NULL.
    """
    listed = [v for v in (values or []) if v is not None]
    if not listed:
        return c.isNull()
    return F.when(c.isNull(), F.lit(True)).otherwise(c.isin(listed))


def pattern_consistent(c: Column, pattern: str) -> Column:
    """True when the leftmost match of the unanchored ``pattern`` is non-empty.

    Unlike ``rlike``, a pattern that can match the empty string does not pass every
    value: only a non-empty first match counts. NULL fails.
    """
    first = F.regexp_extract(c, pattern, 0)
    return F.coalesce(F.length(first) > 0, F.lit(False))
