"""Approximate results within their stated error, and plan shapes that matter at scale."""

from __future__ import annotations

import datetime as dt

from churnscope import sources
from churnscope.operators import cleaning, risk, trends
from churnscope.plans import jobs
from churnscope.plans.daily import daily_retention_run

from .compare import duck

AS_OF = dt.date(2026, 6, 30)


def test_approx_active_customers_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r.usage_month: r.approx_active_customers for r in trends.approx_monthly_active_customers(sources.usage(spark, folder)).collect()}
    exact = dict(
        duck(folder)
        .sql(
            "SELECT CAST(date_trunc('month', activity_date) AS DATE), count(DISTINCT customer_id) FROM usage_activity "
            "WHERE activity_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, month


def test_approx_quantiles_within_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = trends.approx_usage_quantiles(sources.usage(spark, folder)).collect()
    con = duck(folder)
    values = {}
    for month, gb in con.sql(
        "SELECT CAST(date_trunc('month', activity_date) AS DATE), CAST(data_used_gb AS DOUBLE) "
        "FROM (SELECT DISTINCT * FROM usage_activity) WHERE activity_date IS NOT NULL AND data_used_gb IS NOT NULL"
    ).fetchall():
        values.setdefault(month, []).append(gb)
    assert {r.usage_month for r in got} == set(values)
    for r in got:
        vals = values[r.usage_month]
        assert r.rows == len(vals)
        for q, v in ((0.5, r.p50_gb), (0.9, r.p90_gb), (0.99, r.p99_gb)):
            assert v in vals
            at_most = sum(1 for x in vals if x <= v) / len(vals)
            below = sum(1 for x in vals if x < v) / len(vals)
            assert at_most >= q - 0.01 and below <= q + 0.01, (r.usage_month, q)


def test_daily_run_publishes_the_call_list(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.01"
    published = sorted(tuple(r) for r in daily_retention_run(spark, folder, f"{scratch_dir}/d", AS_OF).collect())
    base = cleaning.clean_customer_base(sources.customers(spark, folder))
    direct = risk.retention_targets(risk.customer_risk_scores(base, sources.usage(spark, folder), AS_OF), base)
    assert published == sorted(tuple(r) for r in direct.collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_hash_aggregate(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for name in (
        "customer_risk_scores",
        "usage_trend",
        "declining_usage",
        "monthly_usage_summary",
        "billing_outstanding_balance",
        "apply_customer_updates",
        "spend_ranking",
        "cohort_retention",
        "executive_summary",
    ):
        df = getattr(jobs, f"run_{name}")(spark, folder)
        df.write.format("noop").mode("overwrite").save()
        plan = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "SortAggregate", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


def test_usage_scan_pushes_date_filter_and_prunes_columns(spark, data_root):
    df = trends.usage_trend(sources.usage(spark, f"{data_root}/sf0.001"), AS_OF)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(activity_date), GreaterThanOrEqual(activity_date," in plan
    assert "ReadSchema: struct<activity_id:bigint,customer_id:string,activity_date:date,data_used_gb:decimal(5,2)>" in plan


def test_views_answer_sql(spark, data_root):
    from churnscope.plans.views import register_views

    folder = f"{data_root}/sf0.01"
    names = register_views(spark, folder, AS_OF)
    assert "high_risk_customers" in names
    got = spark.sql(
        "SELECT risk_category, count(*) AS n FROM high_risk_customers WHERE contract_type = 'Monthly' GROUP BY 1"
    ).collect()
    base = cleaning.clean_customer_base(sources.customers(spark, folder))
    direct = risk.high_risk_customers(risk.customer_risk_scores(base, sources.usage(spark, folder), AS_OF), base)
    expected = direct.where("contract_type = 'Monthly'").groupBy("risk_category").count().collect()
    assert sorted(tuple(r) for r in got) == sorted(tuple(r) for r in expected)
    snapshot = spark.sql("SELECT total_customers FROM daily_churn_metrics").collect()[0][0]
    assert snapshot == spark.sql("SELECT count(*) FROM clean_customer_base").collect()[0][0]


def test_command_line_writes_a_job_result(spark, data_root, scratch_dir):
    from churnscope.__main__ import job_names, main

    assert "retention_targets" in job_names() and "stream_usage_ingest" in job_names()
    out = f"{scratch_dir}/summary"
    assert main(["executive_summary", f"{data_root}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).count() == 6
    sql_out = f"{scratch_dir}/by_category"
    query = "SELECT risk_category, count(*) AS n FROM customer_risk_scores GROUP BY 1"
    assert main(["sql", f"{data_root}/sf0.001", "--query", query, "--output", sql_out]) == 0
    assert 1 <= spark.read.parquet(sql_out).count() <= 4


def test_views_can_read_stored_scores(spark, data_root, scratch_dir):
    from churnscope.plans.storage import write_table
    from churnscope.plans.views import register_views

    folder = f"{data_root}/sf0.001"
    base = cleaning.clean_customer_base(sources.customers(spark, folder))
    stored = write_table(risk.customer_risk_scores(base, sources.usage(spark, folder), AS_OF), f"{scratch_dir}/scores")
    register_views(spark, folder, AS_OF, scores_path=f"{scratch_dir}/scores")
    via_view = spark.sql("SELECT customer_id, final_risk_score FROM customer_risk_scores")
    assert via_view.exceptAll(stored.select("customer_id", "final_risk_score")).count() == 0
    assert spark.sql("SELECT count(*) FROM high_risk_customers").collect()[0][0] == risk.high_risk_customers(stored, base).count()
