"""Numeric text coercion and the arithmetic shared by several reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER_PATTERN = r"^[+-]?\d+(\.\d+)?$"

# Cell texts that stand for a missing value rather than a bad one.
MISSING_NUMBER_TEXTS = ["", "-"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_number(col: Column | str) -> Column:
    """Text to double when, after trimming, it is a plain decimal number.

    ``-``, empty, null, thousands separators (``1,234``) and any other text
    give null.  The pattern check comes first, so Spark never sees a cast
    that could fail (``1d`` or ``Infinity`` would otherwise be accepted).
    """
    t = F.trim(_col(col))
    return F.when(t.rlike(PLAIN_NUMBER_PATTERN), t.cast("double"))


def is_bad_number_text(col: Column | str) -> Column:
    """True when the text is present, not a missing marker, and not plain."""
    t = F.trim(_col(col))
    return (
        t.isNotNull()
        & ~t.isin(*MISSING_NUMBER_TEXTS)
        & ~t.rlike(PLAIN_NUMBER_PATTERN)
    )


def finite_or_null(col: Column | str) -> Column:
    """NaN and infinities become null, so they never win a sort or a max."""
    c = _col(col)
    return F.when(
        F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf"))), F.lit(None)
    ).otherwise(c)


def pct_change(new: Column | str, old: Column | str) -> Column:
    """(new - old) / old * 100; null when either is null or old is 0."""
    n, o = _col(new), _col(old)
    return F.try_divide(n - o, o) * F.lit(100.0)


def direction(change: Column | str) -> Column:
    """'up' for a change of zero or more, 'down' below zero, else null."""
    c = _col(change)
    return F.when(c >= 0, F.lit("up")).when(c < 0, F.lit("down"))
