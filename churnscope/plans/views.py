"""Named relations for SQL users.

``register_views`` makes the raw tables and the derived relations available
to ``spark.sql``: the typed raw tables, ``clean_customer_base``,
``clean_customers``, ``customer_risk_scores``, ``high_risk_customers`` and
``daily_churn_metrics``. The views are lazy plans; a query over them is
optimised together with the view definitions, so filters and column choices
reach the Parquet scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from churnscope import sources
from churnscope.operators import cleaning, metrics, risk


def register_views(spark: SparkSession, data_dir: str, as_of: dt.date, scores_path: str | None = None) -> list[str]:
    """Registers the views over the raw tables in ``data_dir``; returns their names.

    With ``scores_path`` the score view reads that stored table (as the
    daily run writes it) instead of recomputing scores from usage.
    """
    customers = sources.customers(spark, data_dir)
    usage = sources.usage(spark, data_dir)
    base = cleaning.clean_customer_base(customers)
    scores = (
        spark.read.parquet(scores_path) if scores_path else risk.customer_risk_scores(base, usage, as_of)
    )
    views = {
        "customers": customers,
        "usage_activity": usage,
        "billing_history": sources.billing(spark, data_dir),
        "customer_updates": sources.customer_updates(spark, data_dir),
        "clean_customer_base": base,
        "clean_customers": cleaning.clean_customers(base, as_of),
        "customer_risk_scores": scores,
        "high_risk_customers": risk.high_risk_customers(scores, base),
        "daily_churn_metrics": metrics.daily_snapshot(base, as_of),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
