"""Date parsing for the exchange and close-only files.

Both parsers are short chains of built-ins: trim, rewrite the text into
one canonical shape with ``regexp_replace``, then let strict
``try_to_date`` patterns accept it or give null (31-02-2024 is rejected).
Each step is evaluated once per row, which keeps the expression small
enough for whole-stage codegen and cheap to repeat in pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, then their three-letter abbreviations, in calendar order.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]
MONTH_ABBREVIATIONS = [
    "jan", "feb", "mar", "apr", "may", "jun",
    "jul", "aug", "sep", "oct", "nov", "dec",
]

# Day and month (digits or a name) with their separators, before a year.
_DAY_MONTH = r"(?<head>\d{1,2}[-/. ](?:\d{1,2}|[A-Za-z]+)[-/. ])"
# A two-digit year 69-99 (19xx) or 00-68 (20xx).
_LATE_CENTURY_YEAR = _DAY_MONTH + r"(?<yy>69|[7-9]\d)$"
_EARLY_CENTURY_YEAR = _DAY_MONTH + r"(?<yy>6[0-8]|[0-5]\d)$"
# Day-first shapes after separators become '-', each with the strict
# pattern that reads it.  The shape is tested first so ``try_to_date`` only
# fails (an internal exception, which is slow) on impossible dates.
DAY_FIRST_SHAPES = [
    (r"^\d{1,2}-[A-Za-z]{3}-\d{4}$", "d-MMM-yyyy"),
    (r"^\d{1,2}-\d{1,2}-\d{4}$", "d-M-yyyy"),
    (r"^\d{1,2}-[A-Za-z]{4,9}-\d{4}$", "d-MMMM-yyyy"),
    (r"^\d{8}$", "ddMMyyyy"),
]


def parse_day_first(col: Column | str) -> Column:
    """Day-month-year text to a date; anything unreadable gives null.

    Accepts ``05-Jan-2024``, ``05-01-2024``, ``5/1/2024``, `` 05-JAN-2024``,
    ``05012024``, ``05-Jan-24`` and ``05-January-2024``; separators may be
    '-', '/', '.' or a space.  Month names match in any case.  Two-digit
    years 69-99 are 19xx and 00-68 are 20xx.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    widened = F.regexp_replace(
        F.regexp_replace(t, "^" + _LATE_CENTURY_YEAR, "${head}19${yy}"),
        "^" + _EARLY_CENTURY_YEAR, "${head}20${yy}",
    )
    # Two-digit years are rare: test the shape once before rewriting.
    t = F.when(t.rlike(r"[-/. ]\d{2}$"), widened).otherwise(t)
    unified = F.translate(t, "/. ", "---")
    out = None
    for shape, fmt in DAY_FIRST_SHAPES:
        branch = (F.when if out is None else out.when)(unified.rlike(shape), F.try_to_date(unified, fmt))
        out = branch
    return out


def parse_year_first(col: Column | str) -> Column:
    """Year-month-day text (``2024-01-05``, ``2024/1/5``) to a date, else null."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.regexp_replace(F.trim(c), "/", "-")
    return F.when(t.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.try_to_date(t, "yyyy-M-d"))


def calendar_days(anchor: Column | str, first: int | Column, last: int | Column) -> Column:
    """Array of consecutive calendar dates ``anchor + first .. anchor + last``
    (1..h for a forecast, -k..0 for padding); empty when ``last < first``."""
    a = F.col(anchor) if isinstance(anchor, str) else anchor
    lo = first if isinstance(first, Column) else F.lit(int(first))
    hi = last if isinstance(last, Column) else F.lit(int(last))
    offsets = F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))
    return F.transform(offsets, lambda k: F.date_add(a, k))
