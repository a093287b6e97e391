"""Column expressions shared by the operators: exact rounding, text and bands."""

from churnscope.functions.bands import age_group, ladder, risk_category, tenure_group, tenure_segment
from churnscope.functions.exact import (
    cents,
    div_half_away,
    exact_double_mean,
    hundredths,
    int_div,
    mean_money,
    pct,
)
from churnscope.functions.text import normalize_status, title_case, trim_spaces

__all__ = [
    "age_group",
    "cents",
    "div_half_away",
    "exact_double_mean",
    "hundredths",
    "int_div",
    "ladder",
    "mean_money",
    "normalize_status",
    "pct",
    "risk_category",
    "tenure_group",
    "tenure_segment",
    "title_case",
    "trim_spaces",
]
