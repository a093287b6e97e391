"""Loaders validate and store typed tables; published tables have their layout and survive reruns.

Rows written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from churnscope import sources
from churnscope.operators import cleaning
from churnscope.plans import tables


def _usage_file(path, drop=()):
    cols = {
        "activity_id": pa.array([1, 2, 2, 3], pa.int64()),
        "customer_id": pa.array(["CUST000000001", " CUST000000001", " CUST000000001", None]),
        "activity_date": pa.array([dt.date(2026, 1, 5)] * 4),
        "calls_made": pa.array([5, None, None, 7], pa.int32()),
        "data_used_gb": pa.array([D("1.50"), D("2.00"), D("2.00"), None], pa.decimal128(5, 2)),
        "sms_sent": pa.array([1, 2, 2, 3], pa.int32()),
        "support_tickets": pa.array([0, 1, 1, 0], pa.int32()),
        "payment_delay_days": pa.array([0, 0, 0, 4], pa.int32()),
        "complaints_filed": pa.array([0, 0, 0, 1], pa.int32()),
    }
    pq.write_table(pa.table({k: v for k, v in cols.items() if k not in drop}), path)


def test_load_usage_defaults_absent_measures_and_dedups(spark, scratch_dir):
    src = os.path.join(scratch_dir, "usage.parquet")
    _usage_file(src, drop=("sms_sent", "complaints_filed"))
    out = sources.load_usage(spark, src, f"{scratch_dir}/usage")
    rows = sorted(out.collect())
    assert [r.activity_id for r in rows] == [1, 2, 3]
    assert all(r.sms_sent == 0 and r.complaints_filed == 0 for r in rows)
    assert rows[1].calls_made is None and rows[1].customer_id == " CUST000000001"
    again = sources.load_usage(spark, src, f"{scratch_dir}/usage")
    assert again.count() == 3


def test_load_customers_rejects_long_strings_and_stamps_missing_created_at(spark, scratch_dir):
    loaded_at = dt.datetime(2026, 6, 30, 1, 2, 3)
    ok = pa.table({"customer_id": ["CUST000000001", "CUST000000001"], "city": ["Zürich", "Zürich"], "age": pa.array([30, 31], pa.int32())})
    pq.write_table(ok, f"{scratch_dir}/ok.parquet")
    out = sources.load_customers(spark, f"{scratch_dir}/ok.parquet", f"{scratch_dir}/c1", loaded_at).collect()
    assert len(out) == 2 and all(r.created_at == loaded_at and r.city == "Zürich" for r in out)
    bad = pa.table({"customer_id": ["x" * 51]})
    pq.write_table(bad, f"{scratch_dir}/bad.parquet")
    with pytest.raises(Exception, match="longer than 50"):
        sources.load_customers(spark, f"{scratch_dir}/bad.parquet", f"{scratch_dir}/c2", loaded_at)
    assert not os.path.exists(f"{scratch_dir}/c2/_SUCCESS")


def test_load_customer_updates_rejects_unknown_op(spark, scratch_dir):
    feed = pa.table(
        {
            "update_id": pa.array([1], pa.int64()),
            "customer_id": ["CUST000000001"],
            "changed_at": pa.array([dt.datetime(2026, 1, 1)], pa.timestamp("us")),
            "op": ["merge"],
        }
    )
    pq.write_table(feed, f"{scratch_dir}/feed.parquet")
    with pytest.raises(Exception, match="unknown change op"):
        sources.load_customer_updates(spark, f"{scratch_dir}/feed.parquet", f"{scratch_dir}/u")


def test_partitioned_usage_prunes_months(spark, data_root, scratch_dir):
    usage = sources.usage(spark, f"{data_root}/sf0.01")
    path = f"{scratch_dir}/by_month"
    tables.partition_usage(usage, path)
    months = sorted(d for d in os.listdir(path) if d.startswith("usage_month="))
    assert "usage_month=2026-01-01" in months and len(months) > 12
    got = tables.read_usage_range(spark, path, dt.date(2026, 1, 1), dt.date(2026, 4, 1))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "usage_month" in plan
    expected = usage.where((F.col("activity_date") >= "2026-01-01") & (F.col("activity_date") < "2026-04-01"))
    assert got.drop("usage_month").exceptAll(expected).count() == 0
    assert expected.exceptAll(got.drop("usage_month")).count() == 0


def test_extract_files_are_sorted(spark, data_root, scratch_dir):
    base = cleaning.clean_customer_base(sources.customers(spark, f"{data_root}/sf0.01"))
    path = f"{scratch_dir}/active"
    tables.active_customer_extract(base, path)
    keys = []
    for name in sorted(os.listdir(path)):
        if name.endswith(".parquet"):
            t = pq.read_table(os.path.join(path, name)).to_pylist()
            rows = [(r["contract_type"] is None, r["contract_type"] or "", r["tenure_months"], r["monthly_charges"]) for r in t]
            assert rows == sorted(rows)
            if rows:
                keys.append((rows[0], rows[-1]))
    keys.sort()
    for (_, last), (first, _) in zip(keys, keys[1:]):
        assert last <= first


def test_snapshot_keeps_one_row(spark, data_root, scratch_dir):
    base = cleaning.clean_customer_base(sources.customers(spark, f"{data_root}/sf0.001"))
    path = f"{scratch_dir}/snapshot"
    tables.refresh_snapshot(base, dt.date(2026, 6, 29), path)
    out = tables.refresh_snapshot(base, dt.date(2026, 6, 30), path).collect()
    assert len(out) == 1 and out[0].snapshot_date == dt.date(2026, 6, 30)


def test_daily_run_is_idempotent(spark, data_root, scratch_dir):
    from churnscope.plans.daily import daily_retention_run

    first = sorted(daily_retention_run(spark, f"{data_root}/sf0.001", f"{scratch_dir}/daily", dt.date(2026, 6, 30)).collect())
    second = sorted(daily_retention_run(spark, f"{data_root}/sf0.001", f"{scratch_dir}/daily", dt.date(2026, 6, 30)).collect())
    assert first == second and len(first) > 0
    assert spark.read.parquet(f"{scratch_dir}/daily/daily_snapshot").count() == 1
    scores = spark.read.parquet(f"{scratch_dir}/daily/customer_risk_scores")
    assert scores.count() == scores.select("customer_id").distinct().count()


def test_bucketed_tables_join_without_shuffle(spark, data_root, scratch_dir):
    from churnscope.operators import risk
    from churnscope.plans.storage import write_bucketed

    base = cleaning.clean_customer_base(sources.customers(spark, f"{data_root}/sf0.001"))
    b = write_bucketed(base, f"{scratch_dir}/base", "test_bucketed_base")
    s = write_bucketed(
        risk.customer_risk_scores(b, sources.usage(spark, f"{data_root}/sf0.001"), dt.date(2026, 6, 30)),
        f"{scratch_dir}/scores",
        "test_bucketed_scores",
    )
    # Without broadcasts the join must be a sort-merge join that shuffles neither side.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = s.join(b.select("customer_id", "churned"), "customer_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan
        assert joined.count() == s.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_load_customer_updates_rejects_missing_keys(spark, scratch_dir):
    # Made-up change rows: the second has no customer.
    feed = pa.table(
        {
            "update_id": pa.array([1, 2], pa.int64()),
            "customer_id": ["CUST000000001", None],
            "changed_at": pa.array([dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)], pa.timestamp("us")),
            "op": ["upsert", "delete"],
        }
    )
    pq.write_table(feed, f"{scratch_dir}/feed.parquet")
    with pytest.raises(Exception, match="NULL customer_id"):
        sources.load_customer_updates(spark, f"{scratch_dir}/feed.parquet", f"{scratch_dir}/u")
    assert not os.path.exists(f"{scratch_dir}/u/_SUCCESS")
