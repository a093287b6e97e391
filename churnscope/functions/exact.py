"""Exact decimal arithmetic as column expressions.

Rates and means are reported rounded half away from zero to two places.
Spark's decimal division keeps only six fractional digits and doubles
mis-round halves, so these helpers round integral numerators exactly with
``div`` on longs and only then scale to a decimal.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(num: Column, den: Column) -> Column:
    """Integral division truncating toward zero (SQL ``div``); the quotient is a long."""
    return F.call_function("div", num, den)


def div_half_away(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero, for integral ``num`` and ``den > 0``.

    NULL when ``den`` is 0 or NULL.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    q = int_div(F.abs(n) * 2 + d, d * 2)
    return F.when(d > 0, F.when(n < 0, -q).otherwise(q))


def hundredths(value: Column, precision: int) -> Column:
    """Turns an integral count of hundredths into ``decimal(precision, 2)``."""
    return (value.cast("decimal(38,0)") * F.lit(Decimal("0.01"))).cast(f"decimal({precision},2)")


def cents(amount: Column) -> Column:
    """A two-place decimal amount as an exact long number of hundredths."""
    return (amount * 100).cast("decimal(38,0)")


def pct(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half away from zero to 2 places, as ``decimal(5,2)``.

    NULL when ``whole`` is 0 or NULL, as for an empty input.
    """
    return hundredths(div_half_away(part.cast("decimal(38,0)") * 10000, whole), 5)


def mean_money(amount_sum: Column, n: Column, precision: int = 12) -> Column:
    """Exact mean of two-place amounts, given their exact sum and count, rounded to 2 places."""
    return hundredths(div_half_away(cents(amount_sum), n), precision)


def ratio_2dp(num_hundredths: Column, den: Column, precision: int) -> Column:
    """``num_hundredths / den`` (both integral) rounded half away from zero, as hundredths."""
    return hundredths(div_half_away(num_hundredths, den), precision)


def exact_double_mean(total: Column, n: Column) -> Column:
    """Mean as a double from an exact total and a count; NULL when the count is 0."""
    return F.when(n > 0, total.cast("double") / n.cast("double"))
