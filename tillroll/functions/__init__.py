"""Column expressions used across operators."""

from tillroll.functions.columns import (
    INVOICE_TIME_FORMAT,
    distinct_count_with_null,
    exact_sum,
    first_by_earliest,
    exact_mean,
    parse_invoice_ts,
    round_half_up,
    safe_ratio_percent,
)

__all__ = [
    "INVOICE_TIME_FORMAT",
    "distinct_count_with_null",
    "exact_sum",
    "first_by_earliest",
    "exact_mean",
    "parse_invoice_ts",
    "round_half_up",
    "safe_ratio_percent",
]
