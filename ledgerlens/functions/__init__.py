"""Column expressions shared by the operators."""

from ledgerlens.functions.expressions import (
    BASE,
    CUR,
    Period,
    currency_label,
    first_half,
    month_start,
    normalize_code,
    normalize_ref,
    percent_change,
    to_decimal38,
)

__all__ = [
    "BASE", "CUR", "Period", "currency_label", "first_half", "month_start",
    "normalize_code", "normalize_ref", "percent_change", "to_decimal38",
]
