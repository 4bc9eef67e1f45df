"""Exact arithmetic on scores.

Scores live on a 0.01 grid.  All statistics are computed on integer cents and
rounded once, half away from zero, with integer division; only the final value
is turned into a double.  This avoids double rounding and binary-float halves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_TYPE = "decimal(4,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_score(c: Column | str) -> Column:
    """A double mark on the 0.01 grid as decimal(4,2); NULL if it does not fit."""
    return _col(c).try_cast(SCORE_TYPE)


def mark(c: Column | str) -> Column:
    """Alias of :func:`to_score` for subject marks."""
    return to_score(c)


def cents_of(score: Column | str) -> Column:
    """decimal(4,2) score as a long number of cents (exact)."""
    return (_col(score) * 100).cast("long")


def exact_div(num: Column | str, den: Column | str) -> Column:
    """Integral division of two long columns (SQL ``div``)."""
    return F.call_function("div", _col(num), _col(den))


def half_up(num: Column | str, den: Column | str) -> Column:
    """``num / den`` rounded to an integer, halves away from zero.

    Both are long columns and ``den`` is positive; the result is NULL when
    ``den`` is 0 or NULL.
    """
    num, den = _col(num), F.nullif(_col(den), F.lit(0))
    q = exact_div(F.abs(num) * 2 + den, den * 2)
    return F.when(num < 0, -q).otherwise(q)


def percent_half_up(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` rounded half up to 0.01, as a double; NULL if whole is 0."""
    return half_up(_col(part) * 10000, whole).cast("double") / 100


def score_bin(cents: Column | str) -> Column:
    """Half-point bin of a score in cents: ``floor(score * 2) * 5`` (10.00 -> 100)."""
    return (exact_div(cents, F.lit(50)) * 5).cast("int")
