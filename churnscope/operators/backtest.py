"""Risk as it was known on past days: scores checked against what followed, and forecasts.

Customers are looked at as they stood at the end of several days at once. A
usage row counts for every day whose window it falls in, so one scan and one
aggregate serve all days. What happened after a day never enters that day's
features: the customer extract only holds the present state, so tenure is
counted from the signup date, and of a departure only its date is used.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope import schemas
from churnscope.functions import pct
from churnscope.functions.rows import dealt_out, one_per_delivery
from churnscope.operators import risk

OUTCOME_DAYS = 90


def _dates(days: Sequence[dt.date]) -> Column:
    return F.array(*[F.lit(d) for d in days])


def left_within(days: int = OUTCOME_DAYS) -> Column:
    """Whether a customer subscribed on ``as_of`` left at most ``days`` later."""
    gone = (F.col("churned") == F.lit(True)) & (F.col("churn_date") <= F.date_add("as_of", days))
    return F.coalesce(gone, F.lit(False))


def subscribed_on(base: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """The base customers subscribed on each of ``days``, as rows with ``as_of`` and their tenure then.

    A customer is subscribed from its signup date until before its churn date. Who has no id, no signup date, an
    unknown churn status or a departure without a date is left out. ``tenure_months`` counts the calendar months from
    signup to ``as_of``.
    """
    stays = (F.col("churned") == F.lit(False)) | ((F.col("churned") == F.lit(True)) & (F.col("churn_date") > F.col("as_of")))
    month = lambda c: F.year(c) * 12 + F.month(c)
    return (
        base.where(F.col("customer_id").isNotNull())
        .withColumn("as_of", F.explode(_dates(days)))
        .where((F.col("signup_date") <= F.col("as_of")) & stays)
        .withColumn("tenure_months", (month("as_of") - month("signup_date")).cast("int"))
    )


def usage_before(
    usage: DataFrame, days: Sequence[dt.date], window: int = risk.LOOKBACK_DAYS, more: Sequence[Column] = ()
) -> DataFrame:
    """Usage features per customer and ``as_of``, from ``window`` days before it up to the day itself.

    Rows are first summed up by customer and day, so that an account with very many rows spreads over the tasks.
    ``more`` are further aggregates over these daily sums (see :func:`churnscope.operators.risk.daily_sums`); they may
    use ``as_of``.
    """
    first, last = min(days) - dt.timedelta(window), max(days)
    in_reach = usage.where(F.col("customer_id").isNotNull() & F.col("activity_date").between(F.lit(first), F.lit(last)))
    counted_for = F.filter(_dates(days), lambda d: F.col("activity_date").between(F.date_sub(d, window), d))
    rows, counted = in_reach.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size(counted_for)), F.lit(0))).first()
    once = one_per_delivery(dealt_out(in_reach.select(*schemas.USAGE_COLUMNS), rows, "customer_id", "activity_date"))
    daily = once.groupBy("customer_id", "activity_date").agg(*risk.daily_sums()).withColumn("as_of", F.explode(counted_for))
    return dealt_out(daily, counted, "customer_id", "as_of").groupBy("customer_id", "as_of").agg(*risk.features_of_sums(), *more)


_ZEROS = {
    "total_activities": 0,
    "avg_calls": 0.0,
    "avg_data_usage": 0.0,
    "avg_sms": 0.0,
    "total_support_tickets": 0,
    "avg_payment_delay": 0.0,
    "total_complaints": 0,
}


def past_behavior(base: DataFrame, usage: DataFrame, days: Sequence[dt.date], more: Sequence[Column] = ()) -> DataFrame:
    """Subscribed customers per ``as_of`` next to their usage until then (zeros without any)."""
    customers, features = subscribed_on(base, days), usage_before(usage, days, more=more)
    return customers.join(features, ["customer_id", "as_of"], "left").fillna(_ZEROS)


def past_scores(base: DataFrame, usage: DataFrame, days: Sequence[dt.date], keep: Sequence[str] = ()) -> DataFrame:
    """The risk score of every customer subscribed on each of ``days``, by the rules of the present score."""
    behavior = past_behavior(base, usage, days)
    factors = risk.risk_factors(behavior, F.col("as_of"), keep=["as_of", "churned", "churn_date", *keep])
    return risk.add_risk_category(risk.risk_score(factors))


def risk_score_backtest(base: DataFrame, usage: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Did past scores foretell churn? Per day and risk category: customers scored, and those who left within 90 days."""
    return (
        past_scores(base, usage, days)
        .groupBy("as_of", "risk_category")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(left_within()).alias("churned_90d"))
        .select(
            "as_of", "risk_category", "customers", "churned_90d", pct(F.col("churned_90d"), F.col("customers")).alias("churn_rate")
        )
        .orderBy("as_of", "risk_category")
    )
