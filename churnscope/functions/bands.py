"""Ladders that turn a number into a band label or a factor.

A ladder is a list of ``(comparison, bound, value)`` rungs tried in order; the
first rung that holds wins, and a NULL input falls to ``otherwise`` unless a
rung tests for NULL explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPS = {
    "<": lambda c, b: c < b,
    "<=": lambda c, b: c <= b,
    ">": lambda c, b: c > b,
    ">=": lambda c, b: c >= b,
    "==": lambda c, b: c == b,
}


def ladder(col: Column, rungs: Sequence[tuple[str, Any, Any]], otherwise: Any) -> Column:
    """Builds a ``CASE WHEN`` chain from ``rungs``; ``("null", None, v)`` matches NULL."""
    expr = None
    for op, bound, value in rungs:
        cond = col.isNull() if op == "null" else _OPS[op](col, F.lit(bound))
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return F.lit(otherwise) if expr is None else expr.otherwise(F.lit(otherwise))


# Reporting bands of the cleaned customer projection.
AGE_GROUPS = [("<", 25, "18-24"), ("<", 35, "25-34"), ("<", 50, "35-49")]
AGE_GROUP_OTHERWISE = "50+"

TENURE_SEGMENTS = [
    ("<", 6, "New (<6 months)"),
    ("<", 12, "Recent (6-12 months)"),
    ("<", 24, "Established (1-2 years)"),
]
TENURE_SEGMENT_OTHERWISE = "Loyal (2+ years)"

# Tenure bands of the churn-by-tenure report; they use <= where the segments use <.
TENURE_GROUPS = [
    ("<=", 3, "0-3 months"),
    ("<=", 6, "4-6 months"),
    ("<=", 12, "7-12 months"),
    ("<=", 24, "13-24 months"),
]
TENURE_GROUP_OTHERWISE = "25+ months"
TENURE_GROUP_ORDER = ["0-3 months", "4-6 months", "7-12 months", "13-24 months", "25+ months"]

RISK_CATEGORIES = [(">=", 8, "Critical"), (">=", 6, "High"), (">=", 4, "Medium")]
RISK_CATEGORY_OTHERWISE = "Low"


def age_group(age: Column) -> Column:
    return ladder(age, AGE_GROUPS, AGE_GROUP_OTHERWISE)


def tenure_segment(tenure: Column) -> Column:
    return ladder(tenure, TENURE_SEGMENTS, TENURE_SEGMENT_OTHERWISE)


def tenure_group(tenure: Column) -> Column:
    return ladder(tenure, TENURE_GROUPS, TENURE_GROUP_OTHERWISE)


def risk_category(score: Column) -> Column:
    return ladder(score, RISK_CATEGORIES, RISK_CATEGORY_OTHERWISE)
