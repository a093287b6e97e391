"""Tables stored as folders, replaced extracts, and worked rows for edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnscope import sources
from churnscope.functions.text import title_case
from churnscope.operators import metrics, topics, trends
from churnscope.plans import jobs, storage
from churnscope.plans.daily import daily_retention_run

AS_OF = dt.date(2026, 6, 30)
TABLES = ("customers", "usage_activity", "billing_history", "customer_updates")


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    """The small tables, each stored as a folder of several files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for t in TABLES:
        spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet").repartition(3).write.parquet(f"{root}/{t}.parquet")
    return root


def rows(df):
    return sorted(map(str, df.collect()))


def test_daily_run_reads_folders_and_replaced_extracts(spark, data_root, folders, scratch_dir):
    wanted = rows(jobs.run_retention_targets(spark, f"{data_root}/sf0.01"))
    assert wanted
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    for source in ("sf0.001", "sf0.01"):
        for t in ("customers", "usage_activity"):
            spark.read.parquet(f"{data_root}/{source}/{t}.parquet").coalesce(1).write.mode("overwrite").parquet(f"{landing}/{t}.parquet")
        published = rows(daily_retention_run(spark, landing, out, AS_OF))
    assert published == wanted
    assert rows(daily_retention_run(spark, folders, f"{scratch_dir}/folders", AS_OF)) == wanted


@pytest.mark.parametrize(
    "name", ["usage_ingest", "daily_usage_totals", "customer_activity_state", "inactivity_gaps", "risk_refresh", "customer_updates_merge"]
)
def test_streams_read_folders(spark, data_root, folders, name):
    job = getattr(jobs, f"run_stream_{name}")
    found = rows(job(spark, folders))
    assert found
    assert found == rows(job(spark, f"{data_root}/sf0.01"))


def test_missing_table_fails(spark, scratch_dir):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        sources.stream_source(spark, scratch_dir, "usage_activity")


def test_summary_without_churn_and_without_rows(spark):
    base = spark.createDataFrame([("a", False, Decimal("10.00"))], "customer_id string, churned boolean, monthly_charges decimal(10,2)")
    found = {r.metric: r.value for r in metrics.executive_summary(base).collect()}
    assert (found["Annual Revenue at Risk"], found["Churned Customers"]) == ("$0.00", "0")
    found = {r.metric: r.value for r in metrics.executive_summary(base.limit(0)).collect()}
    assert [found[f"{x} Customers"] for x in ("Total", "Active", "Churned")] == ["0", "0", "0"]
    assert found["Annual Revenue at Risk"] == "$0.00"


def test_share_of_churn_by_tenure(spark):
    base = spark.createDataFrame([(1, True), (2, True), (30, True), (2, False), (5, None)], "tenure_months int, churned boolean")
    found = [tuple(r) for r in metrics.churn_share_by_tenure(base).collect()]
    assert [(g, n, float(s), float(c)) for g, n, s, c in found] == [("0-3 months", 2, 66.67, 66.67), ("25+ months", 1, 33.33, 100.0)]


def test_title_case_changes_nothing_twice(spark):
    texts = ["ßa", "xİb", "o'brien slow-network", "ǆ é", "", "  slow  NETWORK bad", "3g NETWORK"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(title_case(df.t).alias("t"))
    assert [r.t for r in once.collect()] == ["ßa", "Xİb", "O'Brien Slow-Network", "Ǆ É", "", "  Slow  Network Bad", "3g Network"]
    assert once.select(title_case(once.t).alias("t")).collect() == once.collect()


def usage_rows(spark, months):
    """Rows of (customer, month, gigabytes...) as an activity table."""
    found, i = [], 0
    for customer, month, *values in months:
        for v in values:
            i += 1
            found.append((i, customer, dt.date(2026, month, 3), None if v is None else Decimal(v)))
    return spark.createDataFrame(found, "activity_id long, customer_id string, activity_date date, data_used_gb decimal(5,2)")


def test_declining_mean_is_exact(spark):
    thirds = ("0.00", "0.00", "0.01")
    usage = usage_rows(
        spark,
        [
            # Twice a change of exactly -10, on either side of a month without values.
            ("edge", 1, "20.00", "20.00", "20.01"), ("edge", 2, "10.00", "10.00", "10.01"), ("edge", 3, None),
            ("edge", 4, "20.00"), ("edge", 5, "10.00"),
            # Equal means over two changes and over one.
            ("a", 1, "40.00", "40.00", "40.01"), ("a", 2, "7.77"), ("a", 3, *thirds),
            ("b", 1, "20.00"), ("b", 2, "0.00"),
        ],
    )  # edge: (-10 - 10) / 2
    found = [(r.customer_id, r.avg_monthly_decline) for r in trends.declining_usage(usage, AS_OF).collect()]
    assert found == [("a", Decimal("-20.00")), ("b", Decimal("-20.00"))]


def test_every_reason_has_one_topic(spark):
    texts = ["the and of", "unique", "price too high", "price high", "slow network", None, "!!"]
    base = spark.createDataFrame([(str(i), True, t) for i, t in enumerate(texts)], "customer_id string, churned boolean, churn_reason string")
    storage.ensure_checkpoint_dir(spark)
    found = {r.customer_id: r.topic for r in topics.churn_reason_topics(base, k=2).collect()}
    assert sorted(found) == ["0", "1", "2", "3", "4", "6"]
    assert [i for i, t in sorted(found.items()) if t < 0] == ["0", "6"]


def test_bills_are_clustered_by_customer(spark, data_root):
    raw = sources.billing(spark, f"{data_root}/sf0.01")
    assert rows(jobs.run_billing_by_customer_extract(spark, f"{data_root}/sf0.01")) == rows(raw.distinct())


def test_rows_without_a_key_are_written_by_many_tasks(spark, scratch_dir):
    rows = spark.range(4000).selectExpr("if(id % 2 = 0, NULL, concat('C', id)) AS customer_id", "id")
    path = f"{scratch_dir}/bucketed"
    stored = storage.write_bucketed(rows, path, "keyless_rows", buckets=4)
    assert sorted(r.id for r in stored.collect()) == list(range(4000))
    files = [r.n for r in stored.where("customer_id IS NULL").groupBy("_metadata.file_name").agg(F.count("*").alias("n")).collect()]
    assert len(files) == 4 and max(files) < 700
    with_key = stored.where("customer_id IS NOT NULL").select("_metadata.file_name").distinct().count()
    assert with_key == 4
    spark.sql("DROP TABLE keyless_rows")
