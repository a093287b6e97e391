"""Forecasts which subscribers leave within the next ninety days, from what was known on the day.

The model behind a forecast is trained on earlier days, early enough for their
outcome to be known on the day of the forecast. Features come from
:mod:`churnscope.operators.backtest`, which looks at customers as they stood on a
past day; attributes that change when a customer leaves are not among them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.operators import risk
from churnscope.operators.backtest import OUTCOME_DAYS, left_within, past_behavior

#: Days between the days a model learns from, and how many there are.
EVERY_DAYS, TRAINING_DAYS = 30, 4
RECENT_DAYS = 30

CATEGORIES = ("contract_type", "payment_method")
LOGARITHMS = (
    "tenure_months",
    "monthly_charges",
    "total_activities",
    "recent_activities",
    "avg_calls",
    "avg_data_usage",
    "total_support_tickets",
    "avg_payment_delay",
    "total_complaints",
    "recent_complaints",
    "days_inactive",
)


def training_days(as_of: dt.date) -> list[dt.date]:
    """Days whose following ``OUTCOME_DAYS`` are over on ``as_of``, the latest first."""
    return [as_of - dt.timedelta(OUTCOME_DAYS + i * EVERY_DAYS) for i in range(TRAINING_DAYS)]


def features(base: DataFrame, usage: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Model inputs of the customers subscribed on each of ``days``, and whether they left within ``OUTCOME_DAYS``."""
    recent = F.col("activity_date") > F.date_sub("as_of", RECENT_DAYS)
    more = [
        F.sum(F.when(recent, F.col("activities"))).alias("recent_activities"),
        F.sum(F.when(recent, F.col("complaints_filed"))).alias("recent_complaints"),
    ]
    behavior = past_behavior(base, usage, days, more)
    factors = risk.risk_factors(
        behavior.withColumn("inactive_for", F.datediff("as_of", "last_activity_date")),
        F.col("as_of"),
        keep=["as_of", "payment_method", *[c for c in LOGARITHMS[2:-1]], "inactive_for", left_within().cast("double").alias("label")],
    )
    values: dict[str, Column] = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in LOGARITHMS[:-1]}
    values["days_inactive"] = F.coalesce(F.col("inactive_for").cast("double"), F.lit(float(2 * risk.LOOKBACK_DAYS)))
    return factors.select(
        "as_of",
        "customer_id",
        *[F.coalesce(c, F.lit("unknown")).alias(c) for c in CATEGORIES],
        *[F.log1p(v).alias(f"log_{c}") for c, v in values.items()],
        *[F.col(f).cast("double").alias(f) for f in risk.FACTORS],
        "label",
    )


def fit(known: DataFrame) -> PipelineModel:
    """A logistic regression over the features and the rule score's factors, fitted to known outcomes."""
    indexed = [StringIndexer(inputCol=c, outputCol=f"{c}_index", handleInvalid="keep", stringOrderType="alphabetAsc") for c in CATEGORIES]
    encoder = OneHotEncoder(inputCols=[f"{c}_index" for c in CATEGORIES], outputCols=[f"{c}_vector" for c in CATEGORIES])
    inputs = [*[f"log_{c}" for c in LOGARITHMS], *risk.FACTORS, *[f"{c}_vector" for c in CATEGORIES]]
    # Regularised and fitted closely, so that the order in which rows are added up doesn't show.
    model = LogisticRegression(featuresCol="scaled", maxIter=300, regParam=0.001, tol=1e-10)
    scaler = StandardScaler(inputCol="inputs", outputCol="scaled", withMean=True)
    return Pipeline(stages=[*indexed, encoder, VectorAssembler(inputCols=inputs, outputCol="inputs"), scaler, model]).fit(known)


def churn_forecast(
    base: DataFrame, usage: DataFrame, days: Sequence[dt.date], store: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """(as_of, customer_id, churn_probability) of every customer subscribed on each of ``days``.

    Each day has a model of its own, see :func:`training_days`. ``store`` writes a
    table under a name and reads it back. Before anyone has left, everyone's probability is 0.
    """
    found = []
    for day in days:
        known = store(features(base, usage, training_days(day)), f"known-{day}")
        now = features(base, usage, [day])
        if known.where("label = 1").isEmpty():
            probability = now.withColumn("churn_probability", F.lit(0.0))
        else:
            probability = fit(known).transform(now).withColumn("churn_probability", vector_to_array("probability")[1])
        found.append(probability.select("as_of", "customer_id", "churn_probability"))
    forecast = found[0]
    for other in found[1:]:
        forecast = forecast.union(other)
    return forecast
