"""Column expressions made of Spark built-ins (no Python UDFs)."""

from barcast.functions.dates import parse_day_first, parse_year_first
from barcast.functions.numbers import (
    direction,
    finite_or_null,
    is_bad_number_text,
    pct_change,
    plain_number,
)

__all__ = [
    "parse_day_first",
    "parse_year_first",
    "plain_number",
    "is_bad_number_text",
    "finite_or_null",
    "pct_change",
    "direction",
]
