"""Rule-based churn risk: usage features, seven factor ladders, a weighted score and lists.

Usage is reduced to one row per customer *before* it meets the customers
table: the 90-day filter is pushed into the Parquet scan, repeated deliveries
are removed on ``activity_id`` (a uniform key), and the per-customer
aggregate is partial, so a fleet account holding a large share of all rows is
collapsed on the map side instead of landing in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope import schemas
from churnscope.functions.rows import one_per_delivery
from churnscope.functions import age_group, exact_double_mean, int_div, ladder, mean_money, pct, risk_category, tenure_segment

# Factor ladders: (input column, rungs, otherwise). First matching rung wins.
FACTOR_RULES: Mapping[str, tuple[str, Sequence[tuple[str, object, int]], int]] = {
    "risk_contract_factor": ("contract_type", [("==", "Monthly", 9), ("==", "1 Year", 4)], 1),
    "risk_tenure_factor": ("tenure_months", [("<", 3, 10), ("<", 6, 8), ("<", 12, 5), ("<", 24, 3)], 1),
    "risk_low_usage_factor": ("avg_calls", [("<", 10, 8), ("<", 30, 4)], 1),
    "risk_support_factor": ("total_support_tickets", [(">", 5, 10), (">", 2, 6), (">", 0, 3)], 0),
    "risk_payment_factor": ("avg_payment_delay", [(">", 15, 10), (">", 7, 6), (">", 0, 3)], 0),
    "risk_complaint_factor": ("total_complaints", [(">", 2, 10), (">", 0, 5)], 0),
    "risk_inactivity_factor": ("days_inactive", [("null", None, 10), (">", 30, 9), (">", 14, 5)], 0),
}

# Factor weights in hundredths (0.25, 0.20, 0.15, 0.15, 0.15, 0.05, 0.05), so
# the weighted sum is exact and rounds halves up as decimal arithmetic does.
WEIGHTS: Mapping[str, int] = {
    "risk_contract_factor": 25,
    "risk_tenure_factor": 20,
    "risk_low_usage_factor": 15,
    "risk_support_factor": 15,
    "risk_payment_factor": 15,
    "risk_complaint_factor": 5,
    "risk_inactivity_factor": 5,
}
FACTORS = tuple(FACTOR_RULES)
MAX_SCORE = 10
LOOKBACK_DAYS = 90

BEHAVIOR_COLUMNS = (
    "customer_id",
    "tenure_months",
    "contract_type",
    "monthly_charges",
    "churned",
    "churn_reason",
    "total_activities",
    "avg_calls",
    "avg_data_usage",
    "avg_sms",
    "total_support_tickets",
    "avg_payment_delay",
    "total_complaints",
    "last_activity_date",
)
#: Those of them that come from the cleaned customers.
CUSTOMER_INPUTS = BEHAVIOR_COLUMNS[:6]
SCORE_COLUMNS = (
    "customer_id",
    "tenure_months",
    "contract_type",
    "monthly_charges",
    *FACTORS,
    "previously_churned",
    "final_risk_score",
    "risk_category",
)


def feature_aggregates() -> list[Column]:
    """Per-customer usage aggregates; also valid as a streaming aggregation.

    Means are over non-NULL values and are taken from exact sums, so
    threshold tests on them are exact.
    """
    return [
        F.count(F.lit(1)).alias("total_activities"),
        exact_double_mean(F.sum("calls_made"), F.count("calls_made")).alias("avg_calls"),
        exact_double_mean(F.sum("data_used_gb"), F.count("data_used_gb")).alias("avg_data_usage"),
        exact_double_mean(F.sum("sms_sent"), F.count("sms_sent")).alias("avg_sms"),
        F.sum("support_tickets").cast("long").alias("total_support_tickets"),
        exact_double_mean(F.sum("payment_delay_days"), F.count("payment_delay_days")).alias("avg_payment_delay"),
        F.sum("complaints_filed").cast("long").alias("total_complaints"),
        F.max("activity_date").alias("last_activity_date"),
    ]


#: Measures whose means are features, kept as sums and counts so that they can be added up.
MEANS = {"calls_made": "avg_calls", "data_used_gb": "avg_data_usage", "sms_sent": "avg_sms", "payment_delay_days": "avg_payment_delay"}


def daily_sums() -> list[Column]:
    """What usage rows of one day, or of any other part, add to the features of :func:`feature_aggregates`."""
    return [
        F.count(F.lit(1)).alias("activities"),
        *[F.sum(m).alias(f"{m}_sum") for m in MEANS],
        *[F.count(m).alias(f"{m}_count") for m in MEANS],
        F.sum("support_tickets").alias("support_tickets"),
        F.sum("complaints_filed").alias("complaints_filed"),
    ]


def features_of_sums() -> list[Column]:
    """The features of :func:`feature_aggregates`, exactly, from the :func:`daily_sums` of several days."""
    return [
        F.sum("activities").alias("total_activities"),
        *[exact_double_mean(F.sum(f"{m}_sum"), F.sum(f"{m}_count")).alias(mean) for m, mean in MEANS.items()],
        F.sum("support_tickets").alias("total_support_tickets"),
        F.sum("complaints_filed").alias("total_complaints"),
        F.max("activity_date").alias("last_activity_date"),
    ]


def lookback_start(as_of: dt.date, days: int = LOOKBACK_DAYS) -> Column:
    return F.date_sub(F.lit(as_of), days)


def usage_features(usage: DataFrame, since: Column | dt.date, deduplicated: bool = False) -> DataFrame:
    """One row per customer id of usage dated on or after ``since`` (no upper bound).

    Rows repeating an ``activity_id`` count once; pass ``deduplicated`` for
    a table already stored once per ``activity_id`` (as the usage loader
    writes it) to skip that shuffle.
    """
    since_col = since if isinstance(since, Column) else F.lit(since)
    recent = usage.where(F.col("activity_date") >= since_col)
    if not deduplicated:
        recent = one_per_delivery(recent, schemas.USAGE_COLUMNS)
    return recent.groupBy("customer_id").agg(*feature_aggregates())


def behavior_from_features(base: DataFrame, feats: DataFrame, how: str = "left") -> DataFrame:
    """Base customers with a non-NULL id next to their usage features (zeros without usage)."""
    customers = base.where(F.col("customer_id").isNotNull()).select(*CUSTOMER_INPUTS)
    zero_long = F.lit(0).cast("long")
    zero = F.lit(0.0)
    return customers.join(feats, "customer_id", how).select(
        *CUSTOMER_INPUTS,
        F.coalesce("total_activities", zero_long).alias("total_activities"),
        F.coalesce("avg_calls", zero).alias("avg_calls"),
        F.coalesce("avg_data_usage", zero).alias("avg_data_usage"),
        F.coalesce("avg_sms", zero).alias("avg_sms"),
        F.coalesce("total_support_tickets", zero_long).alias("total_support_tickets"),
        F.coalesce("avg_payment_delay", zero).alias("avg_payment_delay"),
        F.coalesce("total_complaints", zero_long).alias("total_complaints"),
        "last_activity_date",
    )


def customer_behavior(
    base: DataFrame, usage: DataFrame, as_of: dt.date, days: int = LOOKBACK_DAYS, deduplicated: bool = False
) -> DataFrame:
    """Every base customer with a non-NULL id, next to its usage features of the last ``days``.

    Customers without usage get zero counts, sums and means and a NULL last date.
    """
    feats = usage_features(
        usage.where(F.col("customer_id").isNotNull()), lookback_start(as_of, days), deduplicated
    )
    return behavior_from_features(base, feats)


def score_behavior(behavior: DataFrame, as_of: dt.date, weights: Mapping[str, int] | None = None) -> DataFrame:
    """The 14 score columns from behaviour rows."""
    w = WEIGHTS if weights is None else weights
    return add_risk_category(risk_score(risk_factors(behavior, as_of), w)).select(*SCORE_COLUMNS)


def risk_factors(
    behavior: DataFrame, as_of: dt.date | Column, rules: Mapping = FACTOR_RULES, keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Seven integer factors per customer from fixed ladders; ``previously_churned`` is false.

    ``as_of`` may be a column of ``behavior``; the columns in ``keep`` are carried along.
    """
    days_inactive = F.datediff(F.lit(as_of), F.col("last_activity_date"))
    inputs = {"days_inactive": days_inactive}
    factors = [
        ladder(inputs.get(col, F.col(col)), rungs, otherwise).cast("int").alias(name)
        for name, (col, rungs, otherwise) in rules.items()
    ]
    return behavior.select(
        "customer_id",
        "tenure_months",
        "contract_type",
        "monthly_charges",
        *factors,
        F.lit(False).alias("previously_churned"),
        *keep,
    )


def risk_score(factors: DataFrame, weights: Mapping[str, int] = WEIGHTS, cap: int = MAX_SCORE) -> DataFrame:
    """Adds ``final_risk_score``: the weighted factor sum rounded half up, capped at ``cap``.

    ``weights`` are in hundredths; integer arithmetic keeps halves exact.
    """
    points = sum(F.col(f).cast("long") * int(w) for f, w in weights.items())
    return factors.withColumn("final_risk_score", F.least(F.lit(cap), int_div(points + 50, F.lit(100)).cast("int")))


def add_risk_category(scores: DataFrame) -> DataFrame:
    """Adds ``risk_category`` from the rounded score."""
    return scores.withColumn("risk_category", risk_category(F.col("final_risk_score")))


def customer_risk_scores(
    base: DataFrame,
    usage: DataFrame,
    as_of: dt.date,
    weights: Mapping[str, int] = WEIGHTS,
    deduplicated: bool = False,
) -> DataFrame:
    """The 14-column score table: one row per base customer with a non-NULL id, churned ones too."""
    return score_behavior(customer_behavior(base, usage, as_of, deduplicated=deduplicated), as_of, weights)


def _scored_base(scores: DataFrame, base: DataFrame, base_cols: Sequence[str]) -> DataFrame:
    b = base.where(F.col("customer_id").isNotNull()).select(
        "customer_id", *[F.col(c).alias(f"base_{c}") for c in base_cols]
    )
    return scores.join(b, "customer_id")


def high_risk_customers(scores: DataFrame, base: DataFrame, min_score: int = 6) -> DataFrame:
    """Active customers scoring at least ``min_score``, highest score first."""
    j = _scored_base(scores, base, ["churned", "churn_reason"])
    return (
        j.where((F.col("final_risk_score") >= min_score) & (F.col("base_churned") == F.lit(False)))
        .select(
            "customer_id",
            "final_risk_score",
            "risk_category",
            "contract_type",
            "tenure_months",
            "monthly_charges",
            F.col("base_churned").alias("churned"),
            F.col("base_churn_reason").alias("churn_reason"),
        )
        .orderBy(F.col("final_risk_score").desc(), F.col("customer_id").asc())
    )


def retention_targets(
    scores: DataFrame, base: DataFrame, min_score: int = 7, min_charge: float = 50, limit: int = 100
) -> DataFrame:
    """The ``limit`` active customers to call first: highest score, then highest charge.

    The cut is a distributed top-k (``TakeOrderedAndProject``); only ``limit``
    rows per partition travel to the final merge.
    """
    j = _scored_base(scores, base, ["churned", "contract_type", "tenure_months", "monthly_charges"])
    return (
        j.where(
            (F.col("base_churned") == F.lit(False))
            & (F.col("final_risk_score") >= min_score)
            & (F.col("base_monthly_charges") > F.lit(min_charge).cast("decimal(10,2)"))
        )
        .orderBy(F.col("final_risk_score").desc(), F.col("base_monthly_charges").desc(), F.col("customer_id").asc())
        .limit(limit)
        .select(
            "customer_id",
            F.col("base_contract_type").alias("contract_type"),
            F.col("base_tenure_months").alias("tenure_months"),
            F.col("base_monthly_charges").alias("monthly_charges"),
            "final_risk_score",
            "risk_category",
        )
        .orderBy(F.col("final_risk_score").desc(), F.col("monthly_charges").desc(), F.col("customer_id").asc())
    )


def churn_by_risk_category(scores: DataFrame, base: DataFrame) -> DataFrame:
    """Outcome check of the rule score: customers, churned, churn rate and mean score per category."""
    j = _scored_base(scores, base, ["churned"])
    return (
        j.groupBy("risk_category")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum(F.when(F.col("base_churned") == F.lit(True), 1).otherwise(0)).cast("long").alias("churned"),
            F.sum("final_risk_score").cast("long").alias("score_sum"),
        )
        .select(
            "risk_category",
            "customers",
            "churned",
            pct(F.col("churned"), F.col("customers")).alias("churn_rate"),
            mean_money(F.col("score_sum").cast("decimal(20,2)"), F.col("customers"), 6).alias("avg_score"),
        )
        .orderBy(F.col("risk_category").asc())
    )


def active_revenue_by_risk_category(scores: DataFrame, base: DataFrame) -> DataFrame:
    """Annual revenue of still-active customers per risk category and its share of the total.

    The total is a scalar subquery over the per-category result.
    """
    j = _scored_base(scores, base, ["churned", "monthly_charges"]).where(F.col("base_churned") == F.lit(False))
    per_cat = j.groupBy("risk_category").agg(
        F.count(F.lit(1)).alias("active_customers"),
        (F.sum("base_monthly_charges") * 12).cast("decimal(24,2)").alias("annual_revenue"),
    )
    total = per_cat.agg(F.sum("annual_revenue")).scalar()
    share = pct_of_amount(F.col("annual_revenue"), total)
    return per_cat.select("risk_category", "active_customers", "annual_revenue", share.alias("share_percent")).orderBy(
        "risk_category"
    )


def pct_of_amount(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` for two-place amounts, exact, rounded half away from zero to 2 places."""
    return pct((part * 100).cast("long"), (whole * 100).cast("long"))


def customer_profile(base: DataFrame, behavior: DataFrame, scores: DataFrame) -> DataFrame:
    """One wide dashboard row per customer: cleaned attributes, usage features and risk score."""
    b = base.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        age_group(F.col("age")).alias("age_group"),
        tenure_segment(F.col("tenure_months")).alias("tenure_segment"),
        "contract_type",
        "payment_method",
        "monthly_charges",
        "churned",
    )
    f = behavior.select("customer_id", "total_activities", "avg_calls", "avg_data_usage", "last_activity_date")
    s = scores.select("customer_id", "final_risk_score", "risk_category")
    return b.join(f, "customer_id", "left").join(s, "customer_id", "left")


def declining_high_risk_targets(declining: DataFrame, scores: DataFrame, base: DataFrame, min_score: int = 6) -> DataFrame:
    """Active customers whose data use falls steeply and whose score is at least ``min_score``."""
    j = _scored_base(scores, base, ["churned", "monthly_charges"])
    return (
        declining.select("customer_id", "avg_monthly_decline")
        .join(j, "customer_id")
        .where((F.col("base_churned") == F.lit(False)) & (F.col("final_risk_score") >= min_score))
        .select(
            "customer_id",
            "avg_monthly_decline",
            "final_risk_score",
            "risk_category",
            F.col("base_monthly_charges").alias("monthly_charges"),
        )
        .orderBy(F.col("avg_monthly_decline").asc(), F.col("customer_id").asc())
    )
