"""Every job with a SQL statement returns the same rows (and order, where one is defined) as
DuckDB running that statement over the same raw tables."""

from __future__ import annotations

import os

import pytest

from churnscope import sqlspec
from churnscope.plans import jobs

from .compare import duck, duck_rows, same_multiset, spark_rows

STATEMENTS = sqlspec.statements()
OVER_SCORES = sqlspec.statements(stored=True)

# Jobs whose rows come in a defined order, compared position by position.
ORDERED = {
    "churn_by_tenure",
    "top_churn_reasons",
    "monthly_churn_trend",
    "executive_summary",
    "high_risk_customers",
    "retention_targets",
    "spend_ranking",
    "cohort_churn_change",
    "cohort_retention",
    "declining_usage",
    "churn_by_state",
    "churn_by_contract_and_tenure",
    "churn_share_by_tenure",
    "risk_score_backtest",
    "monthly_revenue_movement",
    "plan_change_outcomes",
    "usage_by_plan_in_force",
}


def _folders(root: str) -> list[str]:
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(STATEMENTS | OVER_SCORES))
def test_job_matches_sql(spark, data_root, scratch_dir, name):
    job = getattr(jobs, f"run_{name}")
    for folder in _folders(data_root):
        con = duck(folder)
        if name in OVER_SCORES:
            scores = f"{scratch_dir}/{os.path.basename(folder)}"
            jobs.run_customer_risk_scores(spark, folder).write.parquet(scores)
            con.execute(f"CREATE VIEW scores AS SELECT * FROM read_parquet('{scores}/*.parquet')")
        cols, expected = duck_rows(con, (STATEMENTS | OVER_SCORES)[name])
        df = job(spark, folder)
        assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
        got = spark_rows(df)
        ok, why = same_multiset(got, expected)
        assert ok, f"{name} on {folder}:\n{why}"
        if name in ORDERED:
            assert got == expected, f"{name} on {folder}: order differs"
