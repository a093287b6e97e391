"""Learned churn models with Spark MLlib: churn probability, behavioural segments and
risk-weight fitting.

Training and scoring run as distributed MLlib jobs over the customer
feature table (one row per customer); nothing is collected to the driver but
the fitted coefficients. Label-leaking columns (``churned``, ``churn_date``,
``churn_reason``, ``last_login_date``) are never features.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.operators import risk

HOLDOUT_BUCKETS = 5

CATEGORICAL = ("contract_type", "payment_method", "gender")
NUMERIC = (
    "tenure_months",
    "monthly_charges_d",
    "log_charges",
    "age_d",
    "dependents_d",
    "married_d",
    "days_since_signup",
    "total_activities_d",
    "avg_calls",
    "avg_data_usage",
    "avg_sms",
    "total_support_tickets_d",
    "avg_payment_delay",
    "total_complaints_d",
    "days_inactive",
    "no_recent_usage",
)


def holdout_flag(customer_id: Column, buckets: int = HOLDOUT_BUCKETS) -> Column:
    """True for the fifth of customers (by hash of id) kept out of training."""
    return F.pmod(F.xxhash64(customer_id), F.lit(buckets)) == 0


def model_features(base: DataFrame, behavior: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per customer: attributes and 90-day usage as model inputs, plus the label."""
    b = base.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "gender", "age", "married", "dependents", "payment_method", "signup_date"
    )
    f = behavior.select(
        "customer_id",
        "tenure_months",
        "contract_type",
        "monthly_charges",
        "churned",
        "total_activities",
        "avg_calls",
        "avg_data_usage",
        "avg_sms",
        "total_support_tickets",
        "avg_payment_delay",
        "total_complaints",
        "last_activity_date",
    )
    inactive = F.datediff(F.lit(as_of), F.col("last_activity_date"))
    return f.join(b, "customer_id").select(
        "customer_id",
        F.col("churned").cast("double").alias("label"),
        F.coalesce("contract_type", F.lit("unknown")).alias("contract_type"),
        F.coalesce("payment_method", F.lit("unknown")).alias("payment_method"),
        F.coalesce("gender", F.lit("unknown")).alias("gender"),
        F.col("tenure_months").cast("double").alias("tenure_months"),
        F.col("monthly_charges").cast("double").alias("monthly_charges_d"),
        F.log1p(F.col("monthly_charges").cast("double")).alias("log_charges"),
        F.coalesce(F.col("age").cast("double"), F.lit(35.0)).alias("age_d"),
        F.coalesce(F.col("dependents").cast("double"), F.lit(0.0)).alias("dependents_d"),
        F.coalesce(F.col("married").cast("double"), F.lit(0.5)).alias("married_d"),
        F.coalesce(F.datediff(F.lit(as_of), F.col("signup_date")).cast("double"), F.lit(0.0)).alias("days_since_signup"),
        F.col("total_activities").cast("double").alias("total_activities_d"),
        "avg_calls",
        "avg_data_usage",
        "avg_sms",
        F.col("total_support_tickets").cast("double").alias("total_support_tickets_d"),
        "avg_payment_delay",
        F.col("total_complaints").cast("double").alias("total_complaints_d"),
        F.coalesce(inactive.cast("double"), F.lit(365.0)).alias("days_inactive"),
        F.col("last_activity_date").isNull().cast("double").alias("no_recent_usage"),
    )


def _pipeline(classifier) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(
        inputCols=[*NUMERIC, *[f"{c}_vec" for c in CATEGORICAL]], outputCol="raw_features", handleInvalid="keep"
    )
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    return Pipeline(stages=[*indexers, encoder, assembler, scaler, classifier])


def fit_churn_model(features: DataFrame, reg: float = 0.01):
    """Fits the churn pipeline (encoding, scaling, logistic regression) on labelled customers
    outside the hash holdout; the result can be saved with ``model.write().save(path)``."""
    train = features.where(F.col("label").isNotNull() & ~holdout_flag(F.col("customer_id")))
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0, maxIter=200)
    return _pipeline(lr).fit(train)


def churn_probability_scores(features: DataFrame, model=None, reg: float = 0.01) -> DataFrame:
    """Every customer's churn probability, from ``model`` or a freshly fitted one.

    Customers with a NULL label are scored but never trained on.
    """
    fitted = model if model is not None else fit_churn_model(features, reg)
    scored = fitted.transform(features)
    return scored.select("customer_id", vector_to_array("probability")[1].alias("churn_probability"))


SEGMENT_FEATURES = (
    "avg_calls",
    "avg_data_usage",
    "avg_sms",
    "total_support_tickets_d",
    "avg_payment_delay",
    "total_complaints_d",
    "monthly_charges_d",
    "tenure_months",
    "days_inactive",
)


def _log_features(features: DataFrame) -> DataFrame:
    # log1p tames heavy tails (a fleet account uses hundreds of times more) so
    # one outlier does not claim a centroid of its own.
    return features.select(
        "*", *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"log_{c}") for c in SEGMENT_FEATURES]
    )


def fit_segments(features: DataFrame, k: int = 6, seed: int = 42):
    """The fitted segmentation pipeline: standardised log features, then k-means."""
    assembler = VectorAssembler(inputCols=[f"log_{c}" for c in SEGMENT_FEATURES], outputCol="raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=40)
    return Pipeline(stages=[assembler, scaler, km]).fit(_log_features(features))


def customer_segments(features: DataFrame, k: int = 6, seed: int = 42) -> DataFrame:
    """Behavioural segments by k-means on standardised usage, charge and tenure.

    Returns ``customer_id, segment`` and the segment's size and mean charge,
    tenure, calls and data use, so each segment can be read as a profile.
    """
    model = fit_segments(features, k, seed)
    assigned = model.transform(_log_features(features)).select(
        "customer_id",
        F.col("segment").cast("int").alias("segment"),
        "monthly_charges_d",
        "tenure_months",
        "avg_calls",
        "avg_data_usage",
    )
    profile = assigned.groupBy("segment").agg(
        F.count(F.lit(1)).alias("segment_size"),
        F.round(F.avg("monthly_charges_d"), 2).alias("segment_avg_charge"),
        F.round(F.avg("tenure_months"), 2).alias("segment_avg_tenure"),
        F.round(F.avg("avg_calls"), 2).alias("segment_avg_calls"),
        F.round(F.avg("avg_data_usage"), 2).alias("segment_avg_data_gb"),
    )
    return assigned.select("customer_id", "segment").join(profile, "segment").select(
        "customer_id",
        "segment",
        "segment_size",
        "segment_avg_charge",
        "segment_avg_tenure",
        "segment_avg_calls",
        "segment_avg_data_gb",
    )


def fit_risk_weights(factors: DataFrame, labels: DataFrame, defaults: Mapping[str, int] = risk.WEIGHTS) -> DataFrame:
    """Fits the seven factor weights to observed churn with a non-negative logistic regression.

    ``factors`` holds the seven integer factors per customer and ``labels``
    ``customer_id, churned``. The regression is trained outside the hash
    holdout; the fitted coefficients are rescaled to hundredths summing to
    100, the scale of the default weights, and returned per factor with the
    default for comparison. ``default_auc`` and ``fitted_auc`` (the same on
    every row) are the areas under the ROC curve of the weighted factor sum
    with each set of weights on the held-out customers.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.linalg import Matrices

    names = list(defaults)
    data = (
        factors.join(labels.select("customer_id", "churned"), "customer_id")
        .where(F.col("churned").isNotNull())
        .select("customer_id", *names, F.col("churned").cast("double").alias("label"))
    )
    train = VectorAssembler(inputCols=names, outputCol="features").transform(
        data.where(~holdout_flag(F.col("customer_id")))
    )
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        maxIter=200,
        regParam=0.0,
        standardization=False,
        lowerBoundsOnCoefficients=Matrices.dense(1, len(names), [0.0] * len(names)),
    )
    coefs = [float(c) for c in lr.fit(train).coefficients.toArray()]
    total = sum(coefs) or 1.0
    fitted = {n: 100.0 * c / total for n, c in zip(names, coefs)}

    def points(weights: Mapping[str, float]) -> Column:
        return sum(F.col(n).cast("double") * float(w) for n, w in weights.items())

    held = data.where(holdout_flag(F.col("customer_id"))).select(
        "label", points(defaults).alias("default_points"), points(fitted).alias("fitted_points")
    )
    evaluator = BinaryClassificationEvaluator(labelCol="label")
    default_auc = evaluator.setRawPredictionCol("default_points").evaluate(held)
    fitted_auc = evaluator.setRawPredictionCol("fitted_points").evaluate(held)
    rows = [
        (n, int(defaults[n]), round(fitted[n], 2), c, float(default_auc), float(fitted_auc))
        for n, c in zip(names, coefs)
    ]
    return factors.sparkSession.createDataFrame(
        rows,
        "factor string, default_weight int, fitted_weight double, coefficient double, "
        "default_auc double, fitted_auc double",
    )


def segment_churn_rates(segments: DataFrame, base: DataFrame) -> DataFrame:
    """Per segment: customers, churned, churn rate and the annual revenue of its active customers.

    Tells which behavioural segment loses the most customers and how much
    revenue is still there to keep.
    """
    from churnscope.functions import pct

    b = base.where(F.col("customer_id").isNotNull()).select("customer_id", "churned", "monthly_charges")
    j = segments.select("customer_id", "segment").join(b, "customer_id")
    per = j.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.when(F.col("churned") == F.lit(True), 1).otherwise(0)).cast("long").alias("churned"),
        (F.coalesce(F.sum(F.when(F.col("churned") == F.lit(False), F.col("monthly_charges"))), F.lit(0)) * 12)
        .cast("decimal(24,2)")
        .alias("active_annual_revenue"),
    )
    return per.select(
        "segment", "customers", "churned", pct(F.col("churned"), F.col("customers")).alias("churn_rate"), "active_annual_revenue"
    ).orderBy(F.col("churn_rate").desc(), "segment")


def probability_calibration(probabilities: DataFrame, features: DataFrame, bands: int = 10) -> DataFrame:
    """Observed churn against predicted probability, per probability band of width ``1 / bands``.

    Only customers with a known outcome count that the model was not trained on. A well calibrated model has
    ``observed_rate`` close to ``mean_probability`` in every band.
    """
    labelled = features.where(F.col("label").isNotNull() & holdout_flag(F.col("customer_id"))).select("customer_id", "label")
    j = probabilities.join(labelled, "customer_id")
    band = F.least(F.floor(F.col("churn_probability") * bands), F.lit(bands - 1)).cast("int")
    return (
        j.groupBy(band.alias("band"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg("churn_probability").alias("mean_probability"),
            F.avg("label").alias("observed_rate"),
        )
        .select(
            "band",
            (F.col("band") / F.lit(float(bands))).alias("band_from"),
            ((F.col("band") + 1) / F.lit(float(bands))).alias("band_to"),
            "customers",
            "mean_probability",
            "observed_rate",
        )
        .orderBy("band")
    )
