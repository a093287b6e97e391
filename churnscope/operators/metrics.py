"""Churn KPIs over the cleaned customer base.

Every report is one partially aggregated ``groupBy`` (or a global aggregate)
followed by work on its small result. Counts of churned rows use
``sum(when(...))`` so that an empty input yields NULL like SQL's ``SUM``;
rows whose ``churned`` is NULL count in totals only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions import ladder, mean_money, pct, tenure_group
from churnscope.functions.bands import TENURE_GROUP_ORDER
from churnscope.functions.exact import ratio_2dp


def churned_count() -> Column:
    """Rows with ``churned`` true; NULL on empty input."""
    return F.sum(F.when(F.col("churned") == F.lit(True), 1).otherwise(0)).cast("long")


def active_count() -> Column:
    """Rows with ``churned`` false; NULL on empty input."""
    return F.sum(F.when(F.col("churned") == F.lit(False), 1).otherwise(0)).cast("long")


def _rows() -> Column:
    return F.count(F.lit(1))


def _avg_charge() -> Column:
    return mean_money(F.sum("monthly_charges"), F.count("monthly_charges"))


def overall_churn(base: DataFrame) -> DataFrame:
    """One row: ``total_customers, churned_customers, churn_rate_percent``."""
    return base.agg(_rows().alias("total_customers"), churned_count().alias("churned_customers")).select(
        "total_customers",
        "churned_customers",
        pct(F.col("churned_customers"), F.col("total_customers")).alias("churn_rate_percent"),
    )


def churn_by_contract(base: DataFrame) -> DataFrame:
    """Per contract type: customers, churned, churn rate and exact mean charge; rate descending."""
    return (
        base.groupBy("contract_type")
        .agg(_rows().alias("customers"), churned_count().alias("churned"), _avg_charge().alias("avg_monthly_charges"))
        .select(
            "contract_type",
            "customers",
            "churned",
            pct(F.col("churned"), F.col("customers")).alias("churn_rate"),
            "avg_monthly_charges",
        )
        .orderBy(F.col("churn_rate").desc_nulls_last(), F.col("contract_type").asc_nulls_last())
    )


def churn_by_tenure(base: DataFrame) -> DataFrame:
    """Per tenure band with rows: total, churned, churn rate; from the lowest band up."""
    order = ladder(F.col("tenure_group"), [("==", g, i) for i, g in enumerate(TENURE_GROUP_ORDER)], len(TENURE_GROUP_ORDER))
    return (
        base.groupBy(tenure_group(F.col("tenure_months")).alias("tenure_group"))
        .agg(_rows().alias("total"), churned_count().alias("churned"))
        .select("tenure_group", "total", "churned", pct(F.col("churned"), F.col("total")).alias("churn_rate"))
        .orderBy(order)
    )


def churn_share_by_tenure(base: DataFrame) -> DataFrame:
    """Per tenure band with churn, lowest first: churned customers, their share of all churn, and that of all bands so far."""
    order = ladder(F.col("tenure_group"), [("==", g, i) for i, g in enumerate(TENURE_GROUP_ORDER)], len(TENURE_GROUP_ORDER))
    counts = (
        base.where(F.col("churned") == F.lit(True))
        .groupBy(tenure_group(F.col("tenure_months")).alias("tenure_group"))
        .agg(_rows().alias("churned"))
    )
    # At most one row per band.
    everyone = F.sum("churned").over(Window.partitionBy())
    so_far = F.sum("churned").over(Window.orderBy(order))
    return counts.select(
        "tenure_group",
        "churned",
        pct(F.col("churned"), everyone).alias("share_of_churn"),
        pct(so_far, everyone).alias("cumulative_share"),
    ).orderBy(order)


def contract_churn_ratios(base: DataFrame, contracts: Sequence[str] = ("Monthly", "1 Year", "2 Year")) -> DataFrame:
    """How many times more customers churn on one contract type than on another, for every ordered pair.

    One aggregate row holds all counts. The ratio comes from the unrounded rates; it is NULL if a type has no
    customers or nobody churned on ``compared_with``.
    """
    on = lambda contract: F.col("contract_type") == contract
    counts = base.agg(
        *[F.count_if(on(c)).alias(f"n{i}") for i, c in enumerate(contracts)],
        *[F.count_if(on(c) & (F.col("churned") == F.lit(True))).alias(f"c{i}") for i, c in enumerate(contracts)],
    )
    whole = lambda name: F.col(name).cast("decimal(18,0)")

    def ratio(i: int, j: int) -> Column:
        return ratio_2dp(whole(f"c{i}") * whole(f"n{j}") * 100, whole(f"n{i}") * whole(f"c{j}"), 20)

    pairs = [(i, j) for i in range(len(contracts)) for j in range(len(contracts)) if i != j]
    names = lambda i, j: (F.lit(contracts[i]).alias("contract_type"), F.lit(contracts[j]).alias("compared_with"))
    return counts.select(F.inline(F.array(*[F.struct(*names(i, j), ratio(i, j).alias("churn_ratio")) for i, j in pairs])))


def churn_by_contract_and_tenure(base: DataFrame) -> DataFrame:
    """Churn rate per contract type and tenure band, to see where short tenure and contract interact.

    Ordered by contract type (NULL last), then from the lowest band up.
    """
    order = ladder(F.col("tenure_group"), [("==", g, i) for i, g in enumerate(TENURE_GROUP_ORDER)], len(TENURE_GROUP_ORDER))
    return (
        base.groupBy("contract_type", tenure_group(F.col("tenure_months")).alias("tenure_group"))
        .agg(_rows().alias("customers"), churned_count().alias("churned"))
        .select(
            "contract_type",
            "tenure_group",
            "customers",
            "churned",
            pct(F.col("churned"), F.col("customers")).alias("churn_rate"),
        )
        .orderBy(F.col("contract_type").asc_nulls_last(), order)
    )


def churn_by_state(base: DataFrame) -> DataFrame:
    """Per home state: customers, churned, churn rate and exact mean charge; rate descending."""
    return (
        base.groupBy("state")
        .agg(_rows().alias("customers"), churned_count().alias("churned"), _avg_charge().alias("avg_monthly_charges"))
        .select(
            "state",
            "customers",
            "churned",
            pct(F.col("churned"), F.col("customers")).alias("churn_rate"),
            "avg_monthly_charges",
        )
        .orderBy(F.col("churn_rate").desc_nulls_last(), F.col("state").asc_nulls_last())
    )


def top_churn_reasons(base: DataFrame, limit: int = 5) -> DataFrame:
    """The ``limit`` most common reasons of churned rows, with their share of all churn.

    The share's denominator is a scalar subquery over all churned rows, taken
    before the cut; the cut itself is a distributed top-k, so the many unique
    free-text notes never meet in one task.
    """
    churned = base.where(F.col("churned") == F.lit(True))
    total = churned.agg(_rows()).scalar()
    return (
        churned.groupBy("churn_reason")
        .agg(_rows().alias("churned_customers"))
        .orderBy(F.col("churned_customers").desc(), F.col("churn_reason").asc_nulls_last())
        .limit(limit)
        .select("churn_reason", "churned_customers", pct(F.col("churned_customers"), total).alias("percentage_of_churn"))
        .orderBy(F.col("churned_customers").desc(), F.col("churn_reason").asc_nulls_last())
    )


def churn_by_payment_method(base: DataFrame) -> DataFrame:
    """Per payment method: customers, exact mean charge and churn rate; rate descending."""
    return (
        base.groupBy("payment_method")
        .agg(_rows().alias("total_customers"), _avg_charge().alias("avg_charge"), churned_count().alias("churned"))
        .select(
            "payment_method",
            "total_customers",
            "avg_charge",
            pct(F.col("churned"), F.col("total_customers")).alias("churn_rate"),
        )
        .orderBy(F.col("churn_rate").desc_nulls_last(), F.col("payment_method").asc_nulls_last())
    )


def monthly_churn_trend(base: DataFrame, as_of: dt.date, months: int = 12) -> DataFrame:
    """Churns per month from ``as_of`` minus ``months`` on (no upper bound), with a running total.

    The running sum is a window over the per-month result, which has one row
    per calendar month and so stays small at any data size.
    """
    start = F.add_months(F.lit(as_of), -months)
    per_month = (
        base.where((F.col("churned") == F.lit(True)) & (F.col("churn_date") >= start))
        .groupBy(F.trunc("churn_date", "month").alias("churn_month"))
        .agg(_rows().alias("churned_count"))
    )
    running = Window.orderBy("churn_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.select(
        "churn_month", "churned_count", F.sum("churned_count").over(running).cast("long").alias("cumulative_churn")
    ).orderBy(F.col("churn_month").desc())


def daily_snapshot(base: DataFrame, as_of: dt.date) -> DataFrame:
    """One dashboard row; ``as_of`` labels the row and filters nothing."""
    return base.agg(
        _rows().alias("total_customers"), churned_count().alias("total_churned"), _avg_charge().alias("avg")
    ).select(
        F.lit(as_of).cast("date").alias("snapshot_date"),
        "total_customers",
        "total_churned",
        pct(F.col("total_churned"), F.col("total_customers")).alias("churn_rate"),
        F.col("avg").alias("avg_revenue_per_customer"),
    )


def _money_text(amount: Column) -> Column:
    """``$`` and the amount rounded half away from zero, with thousands separators and no padding."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def executive_summary(base: DataFrame) -> DataFrame:
    """Six ``metric, value`` text rows from one aggregate pass, unpivoted in order."""
    agg = base.agg(
        _rows().alias("total"),
        F.count_if(F.col("churned") == F.lit(False)).alias("active"),
        F.count_if(F.col("churned") == F.lit(True)).alias("churned"),
        _avg_charge().alias("avg_charge"),
        F.coalesce(
            F.sum(F.when(F.col("churned") == F.lit(True), F.col("monthly_charges"))), F.lit(0).cast("decimal(20,2)")
        ).alias("churned_charges"),
    )
    at_risk = (F.col("churned_charges") * 12).cast("decimal(24,2)")
    rows = [
        ("Total Customers", F.col("total").cast("string")),
        ("Active Customers", F.col("active").cast("string")),
        ("Churned Customers", F.col("churned").cast("string")),
        ("Churn Rate (%)", pct(F.col("churned"), F.col("total")).cast("string")),
        ("Avg Monthly Revenue", _money_text(F.col("avg_charge"))),
        ("Annual Revenue at Risk", _money_text(at_risk)),
    ]
    return agg.select(
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), v.alias("value")) for m, v in rows]))
    )
