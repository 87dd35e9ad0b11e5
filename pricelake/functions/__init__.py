"""Column expressions shared by the operators."""

from pricelake.functions.columns import (
    bar_day,
    clean_symbol,
    finite_or_null,
    nan_to_null,
    safe_float,
    safe_ratio,
    trading_date,
)
