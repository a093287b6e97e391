"""Runnable jobs: each reads a landing folder of raw tables and returns one result.

Every job has the signature ``(spark, data_dir) -> DataFrame``, where
``data_dir`` holds ``customers.parquet``, ``usage_activity.parquet``,
``billing_history.parquet`` and ``customer_updates.parquet``. Jobs that
publish a table write it below the session's shared storage folder (see
:mod:`churnscope.plans.storage`) and return the stored table read back.

The reporting date is the session setting ``churnscope.as_of`` (ISO date),
by default the close of the extracts' observed span, 2026-06-30.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from churnscope import schemas, sources
from churnscope.functions.rows import tasks_for
from churnscope.operators import billing as bill
from churnscope.operators import changes, cleaning, metrics, quality, risk, trends
from churnscope.plans import tables
from churnscope.plans.storage import ensure_checkpoint_dir, table_location, write_bucketed, write_table

AS_OF_CONF = "churnscope.as_of"
DEFAULT_AS_OF = dt.date(2026, 6, 30)
PARTITION_RANGE = (dt.date(2026, 1, 1), dt.date(2026, 4, 1))


def as_of(spark: SparkSession) -> dt.date:
    value = spark.conf.get(AS_OF_CONF, None)
    return dt.date.fromisoformat(value) if value else DEFAULT_AS_OF


def stored(spark: SparkSession, data_dir: str, job: str, table: str) -> str:
    """Location of a job's stored table, separate per input folder."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return table_location(spark, f"{job}-{tag}", table)


def base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned customer base every analytic job reads."""
    return cleaning.clean_customer_base(sources.customers(spark, data_dir))


def scores(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Risk scores of the cleaned customers (pass ``cleaned`` to reuse an already built base)."""
    b = base(spark, data_dir) if cleaned is None else cleaned
    return risk.customer_risk_scores(b, sources.usage(spark, data_dir), as_of(spark))


# Ingest -------------------------------------------------------------------


def run_load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    loaded_at = dt.datetime.now().replace(microsecond=0)
    return sources.load_customers(
        spark, sources.table_path(data_dir, "customers"), stored(spark, data_dir, "load", "customers"), loaded_at
    )


def run_load_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.load_usage(
        spark, sources.table_path(data_dir, "usage_activity"), stored(spark, data_dir, "load", "usage_activity")
    )


def run_load_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.load_billing(
        spark, sources.table_path(data_dir, "billing_history"), stored(spark, data_dir, "load", "billing_history")
    )


def run_load_customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.load_customer_updates(
        spark, sources.table_path(data_dir, "customer_updates"), stored(spark, data_dir, "load", "customer_updates")
    )


# Integrity audits ---------------------------------------------------------


def run_customer_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.key_violations(sources.customers(spark, data_dir), "customer_id")


def run_usage_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.key_violations(sources.usage(spark, data_dir), "activity_id")


def run_billing_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.key_violations(sources.billing(spark, data_dir), "billing_id")


def run_usage_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return quality.orphan_rows(sources.usage(spark, data_dir), sources.customers(spark, data_dir))


def run_billing_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return quality.orphan_rows(sources.billing(spark, data_dir), sources.customers(spark, data_dir))


def run_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_audit(sources.customers(spark, data_dir), sources.usage(spark, data_dir))


# Cleaning -----------------------------------------------------------------


def run_fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fill_defaults(sources.customers(spark, data_dir))


def run_repair_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.repair_values(sources.customers(spark, data_dir))


def run_normalize_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_reasons(sources.customers(spark, data_dir))


def run_merge_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.merge_reasons(sources.customers(spark, data_dir))


def run_find_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.find_duplicates(sources.customers(spark, data_dir))


def run_remove_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.remove_duplicates(sources.customers(spark, data_dir))


def run_clean_customer_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_table(base(spark, data_dir), stored(spark, data_dir, "clean", "customers"))


def run_clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_customers(base(spark, data_dir), as_of(spark))


def run_early_churners(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.early_churners(base(spark, data_dir))


# Churn KPIs ---------------------------------------------------------------


def run_overall_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.overall_churn(base(spark, data_dir))


def run_churn_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.churn_by_contract(base(spark, data_dir))


def run_contract_churn_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.contract_churn_ratios(base(spark, data_dir))


def run_churn_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.churn_by_tenure(base(spark, data_dir))


def run_churn_by_contract_and_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.churn_by_contract_and_tenure(base(spark, data_dir))


def run_churn_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.churn_by_state(base(spark, data_dir))


def run_top_churn_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.top_churn_reasons(base(spark, data_dir))


def run_churn_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.churn_by_payment_method(base(spark, data_dir))


def run_monthly_churn_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.monthly_churn_trend(base(spark, data_dir), as_of(spark))


def run_daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_snapshot(base(spark, data_dir), as_of(spark))


def run_refresh_daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.refresh_snapshot(base(spark, data_dir), as_of(spark), stored(spark, data_dir, "snapshot", "daily"))


def run_executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.executive_summary(base(spark, data_dir))


# Risk scoring -------------------------------------------------------------


def run_customer_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.customer_behavior(base(spark, data_dir), sources.usage(spark, data_dir), as_of(spark))


def run_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    behavior = risk.customer_behavior(base(spark, data_dir), sources.usage(spark, data_dir), as_of(spark))
    return risk.risk_factors(behavior, as_of(spark))


def run_customer_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_table(scores(spark, data_dir), stored(spark, data_dir, "scores", "customer_risk_scores"))


def run_high_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    b = base(spark, data_dir)
    return risk.high_risk_customers(scores(spark, data_dir, b), b)


def run_retention_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    b = base(spark, data_dir)
    return risk.retention_targets(scores(spark, data_dir, b), b)


def run_churn_by_risk_category(spark: SparkSession, data_dir: str) -> DataFrame:
    b = base(spark, data_dir)
    return risk.churn_by_risk_category(scores(spark, data_dir, b), b)


def run_active_revenue_by_risk_category(spark: SparkSession, data_dir: str) -> DataFrame:
    b = base(spark, data_dir)
    return risk.active_revenue_by_risk_category(scores(spark, data_dir, b), b)


def run_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    b = base(spark, data_dir)
    behavior = risk.customer_behavior(b, sources.usage(spark, data_dir), as_of(spark))
    s = risk.score_behavior(behavior, as_of(spark))
    return write_table(risk.customer_profile(b, behavior, s), stored(spark, data_dir, "profile", "customer_profile"))


def run_declining_high_risk_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    declining = trends.declining_customers(sources.usage(spark, data_dir), as_of(spark))
    b = base(spark, data_dir)
    return risk.declining_high_risk_targets(declining, scores(spark, data_dir, b), b)


def _judged_month_ends(day: dt.date, months: int) -> list[dt.date]:
    """The last ``months`` month ends, in order, whose following 90 days are over on ``day``."""
    from churnscope.operators.backtest import OUTCOME_DAYS

    ends, following = [], day - dt.timedelta(OUTCOME_DAYS - 1)
    for _ in range(months):
        following = following.replace(day=1) - dt.timedelta(1)
        ends.append(following)
    return ends[::-1]


def run_risk_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnscope.operators import backtest

    days = _judged_month_ends(as_of(spark), months=7)
    return backtest.risk_score_backtest(base(spark, data_dir), sources.usage(spark, data_dir), days)


def run_churn_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts for the reporting date, and for the last month end whose outcome is known by then."""
    from churnscope.operators import forecast

    def store(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, stored(spark, data_dir, "forecast", name))

    days = [*_judged_month_ends(as_of(spark), months=1), as_of(spark)]
    return forecast.churn_forecast(base(spark, data_dir), sources.usage(spark, data_dir), days, store)


def run_paths_to_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures of the last nine months, as usage goes back a year."""
    from churnscope.operators import paths

    since = (as_of(spark).replace(day=1) - dt.timedelta(8 * 30)).replace(day=1)
    return paths.paths_to_churn(base(spark, data_dir), sources.usage(spark, data_dir), since, as_of(spark))


def run_expected_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnscope.operators import value

    return value.expected_customer_revenue(base(spark, data_dir))


# Rankings, cohorts and trends ---------------------------------------------


def run_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.spend_ranking(base(spark, data_dir))


def run_cohort_churn_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.cohort_churn_change(base(spark, data_dir))


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.cohort_retention(base(spark, data_dir))


def run_usage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.usage_trend(sources.usage(spark, data_dir), as_of(spark))


def run_declining_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.declining_usage(sources.usage(spark, data_dir), as_of(spark))


def run_monthly_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_usage_summary(sources.usage(spark, data_dir))


def run_approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.approx_monthly_active_customers(sources.usage(spark, data_dir))


def run_approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.approx_usage_quantiles(sources.usage(spark, data_dir))


def run_retention_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.retention_survival_curve(base(spark, data_dir))


def run_usage_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnscope.operators import shifts

    return shifts.usage_change_points(sources.usage(spark, data_dir))


# Billing ------------------------------------------------------------------


def run_billing_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return bill.billing_status_summary(sources.billing(spark, data_dir))


def run_billing_outstanding_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return bill.billing_outstanding_balance(sources.billing(spark, data_dir))


def run_billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return bill.billing_reconciliation(sources.customers(spark, data_dir), base(spark, data_dir), sources.billing(spark, data_dir))


def run_monthly_revenue_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return bill.monthly_revenue_movement(sources.billing(spark, data_dir))


def run_payment_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return bill.payment_behavior(sources.billing(spark, data_dir))


def run_payment_risk_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    return bill.payment_risk_factor(scores(spark, data_dir), sources.billing(spark, data_dir))


def run_outstanding_by_risk_category(spark: SparkSession, data_dir: str) -> DataFrame:
    balances = bill.billing_outstanding_balance(sources.billing(spark, data_dir))
    return bill.outstanding_by_risk_category(balances, scores(spark, data_dir))


# Change feed --------------------------------------------------------------


def run_apply_customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = changes.apply_customer_updates(base(spark, data_dir), sources.customer_updates(spark, data_dir))
    return write_table(merged, stored(spark, data_dir, "merge", "customers"))


def run_customer_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return changes.customer_state_history(sources.customer_updates(spark, data_dir))


def run_previously_churned_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.previously_churned_flags(sources.customer_updates(spark, data_dir))


def run_risk_scores_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    flags = changes.previously_churned_flags(sources.customer_updates(spark, data_dir))
    return changes.risk_scores_with_history(scores(spark, data_dir), flags)


def run_plan_change_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes up to the last day whose following 90 days are over on the reporting date."""
    ensure_checkpoint_dir(spark)
    until = as_of(spark) - dt.timedelta(changes.OUTCOME_DAYS - 1)
    return changes.plan_change_outcomes(sources.customer_updates(spark, data_dir), until)


def run_usage_by_plan_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.usage_by_plan_in_force(
        sources.usage(spark, data_dir), sources.customer_updates(spark, data_dir), base(spark, data_dir)
    )


# Published tables ---------------------------------------------------------


def run_partition_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    path = stored(spark, data_dir, "partitioned", "usage_activity")
    tables.partition_usage(sources.usage(spark, data_dir), path)
    start, end = PARTITION_RANGE
    return tables.read_usage_range(spark, path, start, end)


def run_usage_by_customer_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.usage_by_customer_extract(
        sources.usage(spark, data_dir), stored(spark, data_dir, "extract", "usage_by_customer")
    )


def run_erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnscope.plans.erasure import erase_deleted_customers

    raw = {
        "customers": sources.customers(spark, data_dir),
        "usage_activity": sources.usage(spark, data_dir),
        "billing_history": sources.billing(spark, data_dir),
        "customer_updates": sources.customer_updates(spark, data_dir),
    }
    return erase_deleted_customers(raw, stored(spark, data_dir, "erased", "tables"))


def run_repair_usage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.repair_usage_customers(
        sources.usage(spark, data_dir), sources.customers(spark, data_dir), stored(spark, data_dir, "repaired", "usage_activity")
    )


def run_billing_by_customer_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.billing_by_customer_extract(
        sources.billing(spark, data_dir), stored(spark, data_dir, "extract", "billing_by_customer")
    )


def run_churn_share_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.churn_share_by_tenure(base(spark, data_dir))


def run_churned_tenure_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.churned_tenure_extract(base(spark, data_dir), stored(spark, data_dir, "extract", "churned_tenure"))


def run_signup_ordered_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.signup_ordered_extract(base(spark, data_dir), stored(spark, data_dir, "extract", "signup_ordered"))


def run_active_customer_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.active_customer_extract(base(spark, data_dir), stored(spark, data_dir, "extract", "active_customers"))


def run_active_tenure_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.active_tenure_extract(base(spark, data_dir), stored(spark, data_dir, "extract", "active_tenure"))


def run_daily_retention_run(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnscope.plans.daily import daily_retention_run

    return daily_retention_run(spark, data_dir, stored(spark, data_dir, "daily", "tables"), as_of(spark))


# Streaming ----------------------------------------------------------------


def _stream(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    root = stored(spark, data_dir, "stream", name)
    return f"{root}/table", f"{root}/checkpoint"


def _stored_base(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] = schemas.CUSTOMER_COLUMNS) -> DataFrame:
    """The cleaned customers stored bucketed by id, so each micro-batch's join shuffles only the batch.

    There are as many buckets as the customers call for, and at least as many as the session's shuffles have partitions.
    """
    path = stored(spark, data_dir, "stream", name) + "/base"
    table = "churnscope_" + hashlib.sha1(path.encode()).hexdigest()[:12] + "_base"
    buckets = max(tasks_for(sources.customers(spark, data_dir).count()), int(spark.conf.get("spark.sql.shuffle.partitions")))
    return write_bucketed(base(spark, data_dir).select(*columns), path, table, buckets=buckets)


def run_stream_usage_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnscope.streaming import usage

    table, ckpt = _stream(spark, data_dir, "usage_ingest")
    landing, files = sources.stream_source(spark, data_dir, "usage_activity")
    return usage.ingest_usage(spark, landing, table, ckpt, file_glob=files)


def run_stream_daily_usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnscope.streaming import usage

    table, ckpt = _stream(spark, data_dir, "daily_totals")
    landing, files = sources.stream_source(spark, data_dir, "usage_activity")
    return usage.daily_usage_totals(spark, landing, table, ckpt, file_glob=files)


def run_stream_customer_activity_state(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnscope.streaming import usage

    table, ckpt = _stream(spark, data_dir, "customer_activity")
    landing, files = sources.stream_source(spark, data_dir, "usage_activity")
    return usage.customer_activity_state(spark, landing, table, ckpt, file_glob=files)


def run_stream_inactivity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnscope.streaming import usage

    table, ckpt = _stream(spark, data_dir, "activity_days")
    landing, files = sources.stream_source(spark, data_dir, "usage_activity")
    days = usage.customer_days(spark, landing, table, ckpt, file_glob=files)
    return usage.inactivity_gaps(days)


def run_stream_windowed_usage_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnscope.streaming import usage

    table, ckpt = _stream(spark, data_dir, "windowed_usage")
    landing, files = sources.stream_source(spark, data_dir, "usage_activity")
    return usage.windowed_usage(spark, landing, table, ckpt, file_glob=files)


def run_stream_risk_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnscope.streaming import scoring

    table, ckpt = _stream(spark, data_dir, "risk_refresh")
    landing, files = sources.stream_source(spark, data_dir, "usage_activity")
    b = _stored_base(spark, data_dir, "risk_refresh", risk.CUSTOMER_INPUTS)
    return scoring.refresh_scores(spark, b, landing, table, ckpt, as_of(spark), file_glob=files)


def run_stream_critical_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnscope.streaming import scoring

    table, ckpt = _stream(spark, data_dir, "critical_alerts")
    landing, files = sources.stream_source(spark, data_dir, "usage_activity")
    b = _stored_base(spark, data_dir, "critical_alerts", risk.CUSTOMER_INPUTS)
    alerts = f"{table}-alerts"
    scoring.refresh_scores(
        spark, b, landing, table, ckpt, as_of(spark), file_glob=files, alerts=alerts
    )
    return scoring.read_alerts(spark, alerts)


def run_stream_customer_updates_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnscope.streaming import changes as stream_changes

    table, ckpt = _stream(spark, data_dir, "customer_updates_merge")
    landing, files = sources.stream_source(spark, data_dir, "customer_updates")
    b = _stored_base(spark, data_dir, "customer_updates_merge")
    return stream_changes.merge_customer_updates(spark, b, landing, table, ckpt, file_glob=files)


# Learned models and generated data -----------------------------------------


def _model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnscope.operators import models

    b = base(spark, data_dir)
    behavior = risk.customer_behavior(b, sources.usage(spark, data_dir), as_of(spark))
    return models.model_features(b, behavior, as_of(spark))


def run_churn_probability_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnscope.operators import models

    features = write_table(_model_features(spark, data_dir), stored(spark, data_dir, "model", "features"))
    model = models.fit_churn_model(features)
    model.write().overwrite().save(stored(spark, data_dir, "model", "churn_pipeline"))
    return models.churn_probability_scores(features, model)


def run_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnscope.operators import models

    features = write_table(_model_features(spark, data_dir), stored(spark, data_dir, "segments", "features"))
    return models.customer_segments(features)


def run_risk_weight_fitting(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnscope.operators import models

    b = base(spark, data_dir)
    behavior = risk.customer_behavior(b, sources.usage(spark, data_dir), as_of(spark))
    factors = write_table(risk.risk_factors(behavior, as_of(spark)), stored(spark, data_dir, "weights", "factors"))
    return models.fit_risk_weights(factors, b)


def run_churn_reason_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnscope.operators import topics

    ensure_checkpoint_dir(spark)
    return topics.churn_reason_topics(base(spark, data_dir))


def run_churn_reason_topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnscope.operators import topics

    ensure_checkpoint_dir(spark)
    return topics.topic_summary(topics.churn_reason_topics(base(spark, data_dir)))


def run_assign_churn_details(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnscope.operators import generate

    return generate.assign_churn_details(sources.customers(spark, data_dir))


def run_generate_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnscope.operators import generate

    ensure_checkpoint_dir(spark)
    return generate.generate_usage(sources.customers(spark, data_dir), as_of(spark))


def run_segment_churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnscope.operators import models

    features = write_table(_model_features(spark, data_dir), stored(spark, data_dir, "segment_rates", "features"))
    return models.segment_churn_rates(models.customer_segments(features), base(spark, data_dir))


def run_churn_probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnscope.operators import models

    features = write_table(_model_features(spark, data_dir), stored(spark, data_dir, "calibration", "features"))
    return models.probability_calibration(models.churn_probability_scores(features), features)
