"""Laws the results obey whatever the data: partition-count independence, totals, monotone
retention, and exact rounding against Python's decimal arithmetic."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnscope import sources
from churnscope.functions import div_half_away, mean_money, pct
from churnscope.operators import cleaning, metrics, risk, trends

from .compare import same_multiset, spark_rows

AS_OF = dt.date(2026, 6, 30)


def _with_partitions(spark, n, build):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        return spark_rows(build())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_results_do_not_depend_on_partition_count(spark, data_root):
    folder = f"{data_root}/odd"

    def build():
        customers = sources.customers(spark, folder).repartition(5)
        base = cleaning.clean_customer_base(customers)
        usage = sources.usage(spark, folder).repartition(3)
        scores = risk.customer_risk_scores(base, usage, AS_OF)
        return (
            risk.retention_targets(scores, base)
            .select(F.lit("t").alias("k"), F.to_json(F.struct("*")).alias("v"))
            .unionByName(trends.spend_ranking(base).select(F.lit("s").alias("k"), F.to_json(F.struct("*")).alias("v")))
            .unionByName(trends.declining_usage(usage, AS_OF).select(F.lit("d").alias("k"), F.to_json(F.struct("*")).alias("v")))
            .unionByName(scores.select(F.lit("r").alias("k"), F.to_json(F.struct("*")).alias("v")))
        )

    ok, why = same_multiset(_with_partitions(spark, 2, build), _with_partitions(spark, 13, build))
    assert ok, why


def test_group_counts_add_up_and_scores_are_unique(spark, data_root):
    folder = f"{data_root}/odd"
    base = cleaning.clean_customer_base(sources.customers(spark, folder))
    total = base.count()
    for report, col in (
        (metrics.churn_by_contract(base), "customers"),
        (metrics.churn_by_tenure(base), "total"),
        (metrics.churn_by_payment_method(base), "total_customers"),
    ):
        assert report.agg(F.sum(col)).collect()[0][0] == total
    scores = risk.customer_risk_scores(base, sources.usage(spark, folder), AS_OF)
    with_id = base.where(F.col("customer_id").isNotNull()).count()
    assert scores.count() == scores.select("customer_id").distinct().count() == with_id
    assert base.where(F.col("customer_id").isNotNull()).groupBy("customer_id").count().where("count > 1").count() == 0


def test_retention_never_rises_with_horizon(spark, data_root):
    base = cleaning.clean_customer_base(sources.customers(spark, f"{data_root}/odd"))
    for r in trends.cohort_retention(base, limit=1000).collect():
        rates = [r.retention_rate_1m, r.retention_rate_3m, r.retention_rate_6m, r.retention_rate_12m]
        if None not in rates:
            assert rates == sorted(rates, reverse=True)


def _half_away(num: int, den: int) -> int:
    return int((Decimal(num) / Decimal(den)).quantize(Decimal(1), rounding=ROUND_HALF_UP))


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(1, 10**9)),
        min_size=1,
        max_size=40,
    )
)
def test_half_away_rounding_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "num long, den long")
    got = [r[0] for r in df.select(div_half_away(F.col("num"), F.col("den"))).collect()]
    assert got == [_half_away(n, d) for n, d in pairs]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**7), st.integers(1, 10**7)), min_size=1, max_size=30))
def test_rates_and_means_match_decimal(spark, pairs):
    pairs = [(min(a, b), b) for a, b in pairs]
    df = spark.createDataFrame([(a, b, Decimal(a) / 100) for a, b in pairs], "part long, whole long, amount decimal(20,2)")
    rows = df.select(pct(F.col("part"), F.col("whole")), mean_money(F.col("amount"), F.col("whole"))).collect()
    for (a, b), (rate, mean) in zip(pairs, rows):
        assert rate == (Decimal(100 * a) / Decimal(b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert mean == (Decimal(a) / 100 / Decimal(b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    from churnscope.operators import changes

    folder = f"{data_root}/sf0.01"

    def build():
        base = cleaning.clean_customer_base(sources.customers(spark, folder))
        usage = sources.usage(spark, folder)
        parts = [
            metrics.monthly_churn_trend(base, AS_OF),
            trends.cohort_churn_change(base),
            trends.usage_trend(usage, AS_OF),
            risk.customer_risk_scores(base, usage, AS_OF),
            changes.customer_state_history(sources.customer_updates(spark, folder)),
        ]
        return [spark_rows(p) for p in parts]

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = build()
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        pacific = build()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for a, b in zip(utc, pacific):
        ok, why = same_multiset(a, b)
        assert ok, why
