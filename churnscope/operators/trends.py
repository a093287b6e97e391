"""Rankings, signup cohorts, usage trends and retention curves.

None of these plans a window over all customers in one partition. Windows
run only over per-month results (a few hundred rows) or per-customer groups
of per-month aggregates; spend ranks and deciles come from counts, see
:func:`spend_ranking`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions import div_half_away, hundredths, int_div, pct
from churnscope.functions.rows import one_per_delivery
from churnscope.operators.metrics import churned_count


def spend_ranking(base: DataFrame, limit: int = 20) -> DataFrame:
    """Top ``limit`` active customers by monthly charge, with rank and spending decile.

    Rank and decile are defined over all active customers with an id, but
    only the top rows are returned, so no global sort or single-partition
    window is needed:

    * the top rows come from a distributed top-k on ``(charge desc, id)``;
    * every row with a higher charge is itself in the top, so the rank is the
      rank *within* the top rows;
    * the decile needs the row's position ``r`` in ascending ``(charge, id)``
      order: ``r = n - (rank - 1) - ties + k``, where ``ties`` counts all
      active rows sharing the charge and ``n`` all ranked rows (one partially
      aggregated pass, flagging rows against a broadcast of at most
      ``limit`` top charges) and ``k`` is the row's place among its tied top
      rows;
    * ``ntile(10)`` over ``n`` rows puts the larger buckets first.
    """
    ranked = base.where((F.col("churned") == F.lit(False)) & F.col("customer_id").isNotNull()).select(
        "customer_id", "signup_date", "monthly_charges"
    )
    top = ranked.orderBy(F.col("monthly_charges").desc_nulls_last(), F.col("customer_id").asc()).limit(limit)
    # At most `limit` distinct charges, so the broadcast side has a fixed bound.
    top_charges = top.select("monthly_charges").distinct().withColumn("is_top", F.lit(True))
    # One pass over the ranked rows: a count per top charge plus one count of all others.
    counts = (
        ranked.join(F.broadcast(top_charges), "monthly_charges", "left")
        .groupBy(F.when(F.col("is_top"), F.col("monthly_charges")).alias("tie_charge"))
        .agg(F.count(F.lit(1)).alias("ties"))
    )
    n = counts.agg(F.sum("ties")).scalar()
    ties = counts.where(F.col("tie_charge").isNotNull()).withColumnRenamed("tie_charge", "monthly_charges")
    by_charge = Window.orderBy(F.col("monthly_charges").desc_nulls_last())
    within_tie = Window.partitionBy("monthly_charges").orderBy(F.col("customer_id").asc())
    with_rank = top.select(
        "*",
        F.rank().over(by_charge).cast("long").alias("spend_rank"),
        F.row_number().over(within_tie).cast("long").alias("k"),
    ).join(ties, "monthly_charges", "left")
    r = n - (F.col("spend_rank") - 1) - F.col("ties") + F.col("k")
    q = int_div(n, F.lit(10))
    m = n % 10
    big = m * (q + 1)
    decile = F.when(r <= big, int_div(r - 1, q + 1) + 1).otherwise(m + int_div(r - 1 - big, q) + 1)
    return with_rank.select(
        "customer_id",
        "signup_date",
        "monthly_charges",
        F.col("monthly_charges").cast("decimal(20,2)").alias("running_ltv"),
        "spend_rank",
        decile.cast("int").alias("spending_decile"),
    ).orderBy("spend_rank", "customer_id")


def cohort_churn_change(base: DataFrame) -> DataFrame:
    """Churn rate per signup-month cohort and its change from the preceding cohort.

    ``mom_change`` is the unrounded rate minus the previous cohort's rounded
    rate, then rounded; the NULL cohort sorts after every month. The window
    runs over one row per cohort.
    """
    per = base.groupBy(F.trunc("signup_date", "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("total_signups"), churned_count().alias("churned_count")
    )
    order = Window.orderBy(F.col("cohort_month").asc_nulls_last())
    rate = pct(F.col("churned_count"), F.col("total_signups"))
    prev = F.lag(rate).over(order)
    with_prev = per.select("*", rate.alias("churn_rate"), prev.alias("prev_month_churn"))
    prev_hundredths = (F.col("prev_month_churn") * 100).cast("decimal(38,0)")
    change = div_half_away(
        F.col("churned_count").cast("decimal(38,0)") * 10000 - prev_hundredths * F.col("total_signups"),
        F.col("total_signups"),
    )
    return with_prev.select(
        "cohort_month",
        "total_signups",
        "churned_count",
        "churn_rate",
        "prev_month_churn",
        hundredths(change, 6).alias("mom_change"),
    ).orderBy(F.col("cohort_month").desc_nulls_first())


def cohort_retention(base: DataFrame, horizons: Sequence[int] = (1, 3, 6, 12), limit: int = 10) -> DataFrame:
    """Share of each signup cohort's distinct customers whose tenure reached each horizon.

    Distinct counts are a two-level aggregate (per cohort and id, then per
    cohort) instead of several ``COUNT(DISTINCT)``, which would copy every
    row once per count.
    """
    per_id = base.groupBy(F.trunc("signup_date", "month").alias("cohort_month"), "customer_id").agg(
        F.max("tenure_months").alias("tenure")
    )
    aggs = [F.count("customer_id").alias("total_customers")]
    aggs += [F.count(F.when(F.col("tenure") >= h, F.col("customer_id"))).alias(f"n{h}") for h in horizons]
    per_cohort = per_id.groupBy("cohort_month").agg(*aggs)
    return (
        per_cohort.orderBy(F.col("cohort_month").desc_nulls_first())
        .limit(limit)
        .select(
            "cohort_month",
            "total_customers",
            *[pct(F.col(f"n{h}"), F.col("total_customers")).alias(f"retention_rate_{h}m") for h in horizons],
        )
        .orderBy(F.col("cohort_month").desc_nulls_first())
    )


def monthly_usage(usage: DataFrame, since: Column) -> DataFrame:
    """Per customer and activity month from ``since`` on: exact GB total in cents and value count.

    Repeated ``activity_id`` rows count once. Also carries the same customer's
    totals of the previous observed month and the value count of the next.
    """
    per = (
        one_per_delivery(
            usage.where(F.col("activity_date") >= since),
            ["activity_id", "customer_id", "activity_date", "data_used_gb"],
        )
        .groupBy("customer_id", F.trunc("activity_date", "month").alias("usage_month"))
        .agg(
            (F.sum("data_used_gb") * 100).cast("decimal(38,0)").alias("gb_cents"),
            F.count("data_used_gb").alias("gb_n"),
        )
    )
    prior = Window.partitionBy("customer_id").orderBy("usage_month")
    return per.select(
        "*",
        F.lag("gb_cents").over(prior).alias("prev_cents"),
        F.lag("gb_n").over(prior).alias("prev_n"),
        F.lead("gb_n").over(prior).alias("next_n"),
    )


def _mean_gb(cents_col: Column, n_col: Column) -> Column:
    return F.when(n_col > 0, cents_col.cast("double") / (n_col.cast("double") * 100.0))


def usage_trend(usage: DataFrame, as_of: dt.date, months: int = 6) -> DataFrame:
    """Mean GB per customer and month from ``as_of`` minus ``months``, with the change from the
    customer's previous observed month (whatever the gap)."""
    m = monthly_usage(usage, F.add_months(F.lit(as_of), -months))
    avg = _mean_gb(F.col("gb_cents"), F.col("gb_n"))
    prev = _mean_gb(F.col("prev_cents"), F.col("prev_n"))
    return m.select(
        "customer_id",
        "usage_month",
        avg.alias("avg_data_usage"),
        prev.alias("prev_month_usage"),
        (avg - prev).alias("usage_change"),
    )


def declining_customers(usage: DataFrame, as_of: dt.date, months: int = 6, threshold_gb: int = -10) -> DataFrame:
    """Every customer whose exact mean month-over-month change is strictly below ``threshold_gb``.

    Returns ``customer_id, latest_month, avg_monthly_decline`` plus the mean
    change itself (``decline_units``) for ordering. A month's mean enters the
    sum of changes once as a later and once as an earlier month, so only the
    first and last of each unbroken run of months count; those few fractions of
    cents and row counts are added exactly.
    """
    m = monthly_usage(usage, F.add_months(F.lit(as_of), -months))
    whole = "decimal(38,0)"
    has = lambda n: F.coalesce(F.col(n) > 0, F.lit(False)).cast("int")
    sign = has("gb_n") * (has("prev_n") - has("next_n"))
    term = F.struct((sign * F.col("gb_cents")).cast(whole).alias("cents"), F.col("gb_n").cast(whole).alias("n"))
    per_customer = m.groupBy("customer_id").agg(
        F.max("usage_month").alias("latest_month"),
        F.sum(has("gb_n") * has("prev_n")).alias("changes"),
        F.array_sort(F.collect_list(F.when(sign != 0, term))).alias("terms"),
    )
    total = F.aggregate(
        "terms",
        F.struct(F.lit(0).cast(whole).alias("over"), F.lit(1).cast(whole).alias("under")),
        lambda done, t: F.struct(
            (done["over"] * t["n"] + t["cents"] * done["under"]).cast(whole).alias("over"),
            (done["under"] * t["n"]).cast(whole).alias("under"),
        ),
    )
    summed = per_customer.where("changes > 0").select("customer_id", "latest_month", "changes", total.alias("total"))
    under = (F.col("total.under") * F.col("changes")).cast(whole)
    kept = summed.where(F.col("total.over") < (under * (100 * threshold_gb)).cast(whole))
    return kept.select(
        "customer_id",
        "latest_month",
        hundredths(div_half_away(F.col("total.over"), under), 12).alias("avg_monthly_decline"),
        ((F.col("total.over") * 10**9).cast(whole) / under).alias("decline_units"),
    )


def declining_usage(usage: DataFrame, as_of: dt.date, months: int = 6, threshold_gb: int = -10, limit: int = 50) -> DataFrame:
    """The ``limit`` customers whose data use falls fastest on average, steepest first."""
    d = declining_customers(usage, as_of, months, threshold_gb)
    return (
        d.orderBy(F.col("decline_units").asc(), F.col("customer_id").asc_nulls_last())
        .limit(limit)
        .select("customer_id", "latest_month", "avg_monthly_decline", "decline_units")
        .orderBy(F.col("decline_units").asc(), F.col("customer_id").asc_nulls_last())
        .drop("decline_units")
    )


def monthly_usage_summary(usage: DataFrame) -> DataFrame:
    """Usage totals per activity month: rows, distinct customers and sums of each measure.

    The distinct count is planned as one aggregate per (month, customer)
    followed by a per-month merge; no ``Expand`` copies the rows.
    """
    rows = one_per_delivery(usage.where(F.col("activity_date").isNotNull()))
    zero = F.lit(0).cast("long")
    return (
        rows.groupBy(F.trunc("activity_date", "month").alias("usage_month"))
        .agg(
            F.count(F.lit(1)).alias("activity_rows"),
            F.countDistinct("customer_id").alias("active_customers"),
            F.sum("calls_made").cast("long").alias("total_calls"),
            F.sum("data_used_gb").alias("total_data_gb"),
            F.sum("sms_sent").cast("long").alias("total_sms"),
            F.sum("support_tickets").cast("long").alias("total_support_tickets"),
            F.sum("complaints_filed").cast("long").alias("total_complaints"),
        )
        .select(
            "usage_month",
            "activity_rows",
            "active_customers",
            F.coalesce("total_calls", zero).alias("total_calls"),
            F.coalesce(F.col("total_data_gb"), F.lit(0)).cast("decimal(25,2)").alias("total_data_gb"),
            F.coalesce("total_sms", zero).alias("total_sms"),
            F.coalesce("total_support_tickets", zero).alias("total_support_tickets"),
            F.coalesce("total_complaints", zero).alias("total_complaints"),
        )
        .orderBy("usage_month")
    )


def approx_monthly_active_customers(usage: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per activity month (relative error ``rsd``).

    Sketches merge map-side, so the cost is one small record per month and
    partition whatever the number of customers.
    """
    return (
        usage.where(F.col("activity_date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy(F.trunc("activity_date", "month").alias("usage_month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_active_customers"))
        .orderBy("usage_month")
    )


def approx_usage_quantiles(usage: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of GB per activity row, per month.

    ``percentile_approx`` keeps a mergeable quantile summary with rank error
    about ``1 / accuracy`` and returns values present in the data.
    """
    rows = one_per_delivery(
        usage.where(F.col("activity_date").isNotNull() & F.col("data_used_gb").isNotNull()),
        ["activity_id", "activity_date", "data_used_gb"],
    )
    q = F.percentile_approx("data_used_gb", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy(F.trunc("activity_date", "month").alias("usage_month"))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select(
            "usage_month",
            "rows",
            F.col("q")[0].cast("double").alias("p50_gb"),
            F.col("q")[1].cast("double").alias("p90_gb"),
            F.col("q")[2].cast("double").alias("p99_gb"),
        )
        .orderBy("usage_month")
    )


def retention_survival_curve(base: DataFrame) -> DataFrame:
    """Kaplan–Meier survival by contract type for every tenure month from 0 to the group's largest.

    Churned rows exit at their tenure, active rows are censored there, NULL
    ``churned`` is left out. Rows are first reduced to counts per contract
    and tenure; the per-month product then runs over that small table.
    """
    known = base.where(F.col("churned").isNotNull() & F.col("tenure_months").isNotNull())
    counts = known.groupBy("contract_type", F.col("tenure_months").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("churned"), 1).otherwise(0)).cast("long").alias("e"),
    )
    months = (
        counts.groupBy("contract_type")
        .agg(F.max("month").alias("top"))
        .select("contract_type", F.explode(F.sequence(F.lit(0), F.col("top"))).alias("month"))
    )
    # NULL contract types form their own group, so the grid joins null-safely.
    c = counts.select(F.col("contract_type").alias("c_type"), F.col("month").alias("c_month"), "n", "e")
    grid = months.join(
        c, months["contract_type"].eqNullSafe(c["c_type"]) & (months["month"] == c["c_month"]), "left"
    ).select(
        "contract_type",
        "month",
        F.coalesce("n", F.lit(0)).alias("n"),
        F.coalesce("e", F.lit(0)).alias("e"),
    )
    later = Window.partitionBy("contract_type").orderBy(F.col("month").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    at_risk = grid.select("*", F.sum("n").over(later).cast("long").alias("at_risk"))
    factor = F.when(F.col("at_risk") > 0, 1.0 - F.col("e") / F.col("at_risk")).otherwise(1.0)
    upto = Window.partitionBy("contract_type").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A running product over the months in order, computed incrementally.
    survival = F.product(factor).over(upto)
    return at_risk.select(
        "contract_type",
        F.col("month").cast("int").alias("month"),
        "at_risk",
        F.col("e").cast("long").alias("exits"),
        survival.alias("survival"),
    ).orderBy(F.col("contract_type").asc_nulls_last(), "month")
