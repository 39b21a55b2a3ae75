"""Table layouts shared by the operators.

``bars`` is the typed daily bar table produced by
:func:`barcast.sources.exchange.typed_bars`.  Operators bind columns by
name, so extra columns are carried along where an operator copies rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric bar columns, in output order.
NUMERIC_BAR_COLUMNS = [
    "prev_close",
    "open",
    "high",
    "low",
    "last_trade_price",
    "close",
    "avg_price",
    "volume",
    "turnover_lacs",
    "traded",
    "deliv_qty",
    "deliv_per",
]

# Columns of the typed bar table, in output order.
BAR_COLUMNS = ["ticker", "series", "date", *NUMERIC_BAR_COLUMNS]

# Raw exchange text column that feeds each numeric bar column.  The raw
# file calls the last traded price ``last_price``; it is renamed so it is
# not confused with a forecast's ``last_price`` (the final fitted close).
RAW_SOURCE_COLUMN = {c: ("last_price" if c == "last_trade_price" else c) for c in NUMERIC_BAR_COLUMNS}

# Row order within a ticker: by date, then series, then the numeric
# columns in output order, all ascending with nulls first.
ROW_ORDER_COLUMNS = ["date", "series", *NUMERIC_BAR_COLUMNS]

BARS_DDL = (
    "ticker string, series string, date date, "
    + ", ".join(f"{c} double" for c in NUMERIC_BAR_COLUMNS)
)

FORECAST_DDL = (
    "ticker string, step int, date date, predicted double, lower_80 double, "
    "upper_80 double, lower_95 double, upper_95 double, last_price double"
)

# Two-sided normal quantiles for the 80% and 95% prediction intervals.
Z80 = 1.2815515655446004
Z95 = 1.959963984540054


def order_columns(df=None) -> list[str]:
    """Row-order columns present in ``df`` (all of them when ``df`` is None).

    Invented rows (``is_synthetic`` true) sort after real rows of the same
    day, so the last row of a padded history is an invented one.
    """
    if df is None:
        return list(ROW_ORDER_COLUMNS)
    present = set(df.columns)
    cols = [c for c in ROW_ORDER_COLUMNS if c in present]
    if "is_synthetic" in present:
        cols.insert(1, "is_synthetic")
    return cols


def row_order(ascending: bool = True, columns: list[str] | None = None) -> list[Column]:
    """Sort expressions of the row order (nulls first when ascending).

    Descending order is the exact reverse: descending with nulls last.
    """
    cols = columns or ROW_ORDER_COLUMNS
    if ascending:
        return [F.col(c).asc_nulls_first() for c in cols]
    return [F.col(c).desc_nulls_last() for c in cols]


def row_order_struct(columns: list[str] | None = None) -> Column:
    """The row order as one struct, for ``max_by``/``min_by`` aggregates.

    Struct comparison is field by field with nulls first, which is the
    ascending row order.
    """
    cols = columns or ROW_ORDER_COLUMNS
    return F.struct(*[F.col(c) for c in cols])


def bar_columns(df) -> list[str]:
    """The bar columns present in ``df``, in output order."""
    present = set(df.columns)
    return [c for c in BAR_COLUMNS if c in present]


def _sql_order(descending: bool) -> str:
    if descending:
        return ", ".join(f"{c} DESC NULLS LAST" for c in ROW_ORDER_COLUMNS)
    return ", ".join(f"{c} ASC NULLS FIRST" for c in ROW_ORDER_COLUMNS)


# The row order in SQL, ascending and its exact reverse.
ROW_ORDER_SQL = _sql_order(False)
ROW_ORDER_DESC_SQL = _sql_order(True)
BAR_COLUMNS_SQL = ", ".join(BAR_COLUMNS)
