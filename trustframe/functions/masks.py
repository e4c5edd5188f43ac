"""Mask rules: hide part of a text value while keeping its length.

A rule argument has the form ``side:::where:::ch``:

* ``last:::N:::ch`` keeps the first N characters and replaces every later one with ch;
* ``first:::N:::ch`` replaces the first min(N, length) characters;
* ``first:::d:::ch`` (d a literal delimiter) replaces the text before the first d, or
  all of it when d is absent;
* ``last:::d:::ch`` replaces the segment between the first and the second d (to the end
  when there is no second d), or all of it when d is absent.

Characters are Unicode code points, NULL stays NULL and the length never changes.
All forms are built-in string functions, so masking runs inside whole-stage codegen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ARG_SEPARATOR = ":::"
DEFAULT_MASK_CHAR = "*"
_TO_END = 2147483647


@dataclass(frozen=True)
class MaskRule:
    side: str  # "first" or "last"
    count: int | None  # N when the middle part is a number
    delimiter: str | None  # d otherwise
    char: str


def parse_mask(argument: str) -> MaskRule:
    """Parse ``side:::N-or-d:::ch``; raises ValueError on a malformed rule."""
    if argument is None:
        raise ValueError("mask rule is missing")
    parts = argument.split(ARG_SEPARATOR)
    if len(parts) < 2 or parts[0].strip().lower() not in ("first", "last") or parts[1] == "":
        raise ValueError(f"malformed mask rule {argument!r}")
    side = parts[0].strip().lower()
    char = parts[2] if len(parts) > 2 and parts[2] != "" else DEFAULT_MASK_CHAR
    middle = parts[1]
    if middle.isdigit():
        return MaskRule(side, int(middle), None, char)
    return MaskRule(side, None, middle, char)


def _fill(ch: str, n: Column) -> Column:
    return F.repeat(F.lit(ch), F.greatest(n, F.lit(0)))


def _tail(s: Column, start: Column) -> Column:
    """Characters of ``s`` from 1-based position ``start`` to the end."""
    return s.substr(start, F.lit(_TO_END))


def keep_prefix(s: Column, n: int, ch: str) -> Column:
    """``last:::N:::ch``: keep the first N characters, mask the rest."""
    return F.concat(s.substr(F.lit(1), F.lit(n)), _fill(ch, F.length(s) - F.lit(n)))


def hide_prefix(s: Column, n: int, ch: str) -> Column:
    """``first:::N:::ch``: mask the first min(N, length) characters."""
    return F.concat(_fill(ch, F.least(F.lit(n), F.length(s))), _tail(s, F.lit(n + 1)))


def hide_before_delimiter(s: Column, d: str, ch: str) -> Column:
    """``first:::d:::ch``: mask the text before the first d, or everything without d."""
    pos = F.locate(d, s)
    return F.when(pos == 0, _fill(ch, F.length(s))).otherwise(F.concat(_fill(ch, pos - 1), _tail(s, pos)))


def _locate_from(d: str, s: Column, start: Column) -> Column:
    """1-based position of ``d`` in ``s`` searching from ``start`` (0 when absent)."""
    p = F.locate(d, _tail(s, start))
    return F.when(p == 0, F.lit(0)).otherwise(p + start - 1)


def hide_after_delimiter(s: Column, d: str, ch: str) -> Column:
    """``last:::d:::ch``: mask the segment between the first and second d (to the end
    when there is no second d), or everything when d is absent."""
    p1 = F.locate(d, s)
    seg_start = p1 + F.lit(len(d))  # first character after the first delimiter
    p2 = _locate_from(d, s, seg_start)
    kept = s.substr(F.lit(1), seg_start - 1)
    masked_to_end = F.concat(kept, _fill(ch, F.length(s) - (seg_start - 1)))
    masked_middle = F.concat(kept, _fill(ch, p2 - seg_start), _tail(s, p2))
    return (
        F.when(p1 == 0, _fill(ch, F.length(s)))
        .when(p2 == 0, masked_to_end)
        .otherwise(masked_middle)
    )


def apply_mask(s: Column, argument: str) -> Column:
    """Apply a mask rule to a text column; NULL stays NULL."""
    rule = parse_mask(argument)
    if rule.count is not None:
        out = keep_prefix(s, rule.count, rule.char) if rule.side == "last" else hide_prefix(s, rule.count, rule.char)
    elif rule.side == "first":
        out = hide_before_delimiter(s, rule.delimiter, rule.char)
    else:
        out = hide_after_delimiter(s, rule.delimiter, rule.char)
    return F.when(s.isNotNull(), out)
