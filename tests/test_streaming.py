"""Streaming jobs reach the batch result whatever the micro-batching, across a restart.

The usage table (and the change feed) is split into several files in its
file order; the first half arrives, the query stops, the rest arrives and the
query restarts from its checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow.parquet as pq
import pytest

from churnscope import sources
from churnscope.operators import changes, cleaning, risk
from churnscope.plans.storage import write_table
from churnscope.streaming import changes as stream_changes
from churnscope.streaming import scoring, usage

from .compare import duck, duck_rows, same_multiset, spark_rows

AS_OF = dt.date(2026, 6, 30)
PARTS = 4


def _split(src: str, landing: str, name: str, parts: int, first: int) -> list[str]:
    """Writes ``src`` as ``parts`` files in row order; returns the paths not yet landed."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    staged = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        path = os.path.join(landing, f"{name}-{i:03d}.parquet")
        if i < first:
            pq.write_table(chunk, path)
            os.utime(path, (time.time() - 100 + i, time.time() - 100 + i))
        else:
            staged.append((path, chunk))
    return staged


def _land(staged) -> None:
    for i, (path, chunk) in enumerate(staged):
        pq.write_table(chunk, path)
        os.utime(path, (time.time() - 50 + i, time.time() - 50 + i))


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _two_runs(folder, scratch_dir, table_name, start):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    staged = _split(os.path.join(folder, f"{table_name}.parquet"), landing, table_name, PARTS, PARTS // 2)
    start(landing)
    _land(staged)
    return start(landing)


def test_ingest_is_exactly_once_across_restart(spark, folder, scratch_dir):
    out = _two_runs(
        folder,
        scratch_dir,
        "usage_activity",
        lambda landing: usage.ingest_usage(
            spark, landing, f"{scratch_dir}/t", f"{scratch_dir}/c", "usage_activity-*.parquet", 1
        ),
    )
    _, expected = duck_rows(duck(folder), "SELECT DISTINCT * FROM usage_activity")
    ok, why = same_multiset(spark_rows(out), expected)
    assert ok, why


def test_daily_totals_match_batch(spark, folder, scratch_dir):
    out = _two_runs(
        folder,
        scratch_dir,
        "usage_activity",
        lambda landing: usage.daily_usage_totals(
            spark, landing, f"{scratch_dir}/t", f"{scratch_dir}/c", "usage_activity-*.parquet", 1
        ),
    )
    sql = """
        SELECT activity_date, count(*), count(DISTINCT customer_id), coalesce(sum(calls_made), 0),
               coalesce(sum(sms_sent), 0), coalesce(sum(data_used_gb), 0)
        FROM (SELECT DISTINCT * FROM usage_activity) WHERE activity_date IS NOT NULL GROUP BY 1
    """
    _, expected = duck_rows(duck(folder), sql)
    ok, why = same_multiset(spark_rows(out), expected)
    assert ok, why


def test_activity_state_matches_batch(spark, folder, scratch_dir):
    out = _two_runs(
        folder,
        scratch_dir,
        "usage_activity",
        lambda landing: usage.customer_activity_state(
            spark, landing, f"{scratch_dir}/t", f"{scratch_dir}/c", "usage_activity-*.parquet", 1
        ),
    )
    sql = """
        SELECT customer_id, min(activity_date), max(activity_date), count(*),
               coalesce(sum(support_tickets), 0), coalesce(sum(complaints_filed), 0)
        FROM (SELECT DISTINCT * FROM usage_activity) WHERE customer_id IS NOT NULL GROUP BY 1
    """
    _, expected = duck_rows(duck(folder), sql)
    ok, why = same_multiset(spark_rows(out), expected)
    assert ok, why


def test_inactivity_gaps_match_batch(spark, folder, scratch_dir):
    days = _two_runs(
        folder,
        scratch_dir,
        "usage_activity",
        lambda landing: usage.customer_days(
            spark, landing, f"{scratch_dir}/t", f"{scratch_dir}/c", "usage_activity-*.parquet", 1
        ),
    )
    sql = """
        SELECT customer_id, prev, activity_date, activity_date - prev FROM (
            SELECT customer_id, activity_date,
                   lag(activity_date) OVER (PARTITION BY customer_id ORDER BY activity_date) AS prev
            FROM (SELECT DISTINCT customer_id, activity_date FROM usage_activity
                  WHERE customer_id IS NOT NULL AND activity_date IS NOT NULL)
        ) WHERE activity_date - prev > 30
    """
    _, expected = duck_rows(duck(folder), sql)
    ok, why = same_multiset(spark_rows(usage.inactivity_gaps(days)), expected)
    assert ok, why


def test_windowed_usage_closes_each_day_once(spark, folder, scratch_dir):
    out = _two_runs(
        folder,
        scratch_dir,
        "usage_activity",
        lambda landing: usage.windowed_usage(
            spark, landing, f"{scratch_dir}/t", f"{scratch_dir}/c", "usage_activity-*.parquet",
            max_files_per_trigger=1,
        ),
    )
    rows = out.collect()
    starts = [r.window_start for r in rows]
    assert len(starts) == len(set(starts))
    total = sum(r.activity_rows for r in rows)
    distinct = duck(folder).sql("SELECT count(DISTINCT activity_id) FROM usage_activity").fetchall()[0][0]
    assert 0 < total <= distinct


def _stored_base(spark, folder, scratch_dir):
    return write_table(cleaning.clean_customer_base(sources.customers(spark, folder)), f"{scratch_dir}/base")


def test_risk_refresh_matches_batch_scores(spark, folder, scratch_dir):
    base = _stored_base(spark, folder, scratch_dir)
    alerts = f"{scratch_dir}/alerts"
    out = _two_runs(
        folder,
        scratch_dir,
        "usage_activity",
        lambda landing: scoring.refresh_scores(
            spark, base, landing, f"{scratch_dir}/t", f"{scratch_dir}/c", AS_OF, "usage_activity-*.parquet",
            alerts=alerts, max_files_per_trigger=1,
        ),
    )
    expected = risk.customer_risk_scores(base, sources.usage(spark, folder), AS_OF)
    ok, why = same_multiset(spark_rows(out), spark_rows(expected))
    assert ok, why
    raised = scoring.read_alerts(spark, alerts).collect()
    ids = [r.customer_id for r in raised]
    assert len(ids) == len(set(ids))
    assert all(r.risk_category == "Critical" for r in raised)


def test_update_merge_matches_batch_merge(spark, folder, scratch_dir):
    base = _stored_base(spark, folder, scratch_dir)
    out = _two_runs(
        folder,
        scratch_dir,
        "customer_updates",
        lambda landing: stream_changes.merge_customer_updates(
            spark, base, landing, f"{scratch_dir}/t", f"{scratch_dir}/c", "customer_updates-*.parquet", 1
        ),
    )
    expected = changes.apply_customer_updates(base, sources.customer_updates(spark, folder))
    ok, why = same_multiset(spark_rows(out), spark_rows(expected))
    assert ok, why


def test_continuous_ingest_picks_up_new_files(spark, folder, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    staged = _split(os.path.join(folder, "usage_activity.parquet"), landing, "usage_activity", PARTS, 1)
    table = f"{scratch_dir}/t"
    usage.ingest_usage(spark, landing, table, f"{scratch_dir}/c", "usage_activity-*.parquet", continuous="1 second")
    try:
        _land(staged)
        for query in spark.streams.active:
            query.processAllAvailable()
    finally:
        for query in spark.streams.active:
            query.stop()
    _, expected = duck_rows(duck(folder), "SELECT DISTINCT * FROM usage_activity")
    ok, why = same_multiset(spark_rows(usage.read_ingested(spark, table)), expected)
    assert ok, why


def test_compaction_keeps_latest_rows(spark, folder, scratch_dir):
    from churnscope.streaming.common import compact_latest, read_latest

    table = f"{scratch_dir}/t"
    base = _stored_base(spark, folder, scratch_dir)
    stream_changes.merge_customer_updates(spark, base, folder, table, f"{scratch_dir}/c", "customer_updates.parquet")
    before = spark_rows(read_latest(spark, table, stream_changes.MERGED, ["customer_id"]))
    compacted = compact_latest(spark, table, stream_changes.MERGED, ["customer_id"], f"{scratch_dir}/compacted")
    ok, why = same_multiset(spark_rows(compacted), before)
    assert ok and before, why


def test_running_totals_keep_no_streaming_state(spark, folder, scratch_dir):
    for name, job in (
        ("totals", usage.daily_usage_totals),
        ("activity", usage.customer_activity_state),
        ("days", usage.customer_days),
    ):
        job(spark, folder, f"{scratch_dir}/{name}", f"{scratch_dir}/{name}-progress", "usage_activity.parquet")
        assert os.listdir(f"{scratch_dir}/{name}-progress/commits")
        assert not os.path.exists(f"{scratch_dir}/{name}-progress/state")


def test_ingest_drops_copies_arriving_in_later_batches(spark, scratch_dir):
    import pyarrow as pa

    from churnscope import schemas

    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)

    def rows(ids):
        # Made-up usage rows; a repeated id carries identical values.
        return pa.table(
            {
                "activity_id": pa.array(ids, pa.int64()),
                "customer_id": [f"C{i}" for i in ids],
                "activity_date": pa.array([dt.date(2026, 1, 1 + i) for i in ids]),
                "calls_made": pa.array(ids, pa.int32()),
            }
        )

    batches = [[1, 2], [2, 3, 3], [1, 4, 4, 9]]
    for n, ids in enumerate(batches):
        path = os.path.join(landing, f"u-{n}.parquet")
        pq.write_table(rows(ids), path)
        os.utime(path, (time.time() - 100 + n, time.time() - 100 + n))
    table = f"{scratch_dir}/t"
    out = usage.ingest_usage(spark, landing, table, f"{scratch_dir}/c", "u-*.parquet", 1, id_bucket_width=2)
    got = sorted((r.activity_id, r.calls_made, r.sms_sent) for r in out.collect())
    assert got == [(1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 4, 0), (9, 9, 0)]
    assert out.columns == list(schemas.USAGE_COLUMNS)


def test_replayed_ingest_batch_rewrites_only_its_partitions(spark, scratch_dir):
    table = f"{scratch_dir}/t"
    first = spark.createDataFrame([(1, 0, 0), (2, 0, 1)], "activity_id long, id_bucket long, batch_id long")
    first.write.partitionBy("id_bucket", "batch_id").parquet(table)
    replay = spark.createDataFrame([(3, 0, 1)], "activity_id long, id_bucket long, batch_id long")
    replay.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("id_bucket", "batch_id").parquet(table)
    assert sorted(r.activity_id for r in spark.read.parquet(table).collect()) == [1, 3]


def test_watermark_closes_windows_and_drops_late_rows(spark, scratch_dir):
    import pyarrow as pa

    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)

    def day(n):
        return dt.date(2026, 1, n)

    # Made-up usage: (activity_id, day, calls); file order is arrival order.
    files = [
        [(1, day(10), 1), (2, day(10), 2), (2, day(10), 2), (3, day(12), 4)],
        [(5, day(11), 16), (6, day(20), 32)],
        [(4, day(9), 8)],
    ]
    for n, rows in enumerate(files):
        table = pa.table(
            {
                "activity_id": pa.array([r[0] for r in rows], pa.int64()),
                "customer_id": ["C1"] * len(rows),
                "activity_date": pa.array([r[1] for r in rows]),
                "calls_made": pa.array([r[2] for r in rows], pa.int32()),
            }
        )
        path = os.path.join(landing, f"w-{n}.parquet")
        pq.write_table(table, path)
        os.utime(path, (time.time() - 100 + n, time.time() - 100 + n))
    out = usage.windowed_usage(
        spark, landing, f"{scratch_dir}/t", f"{scratch_dir}/c", "w-*.parquet",
        lateness="2 days", max_files_per_trigger=1,
    )
    got = sorted((r.window_start, r.activity_rows, r.total_calls) for r in out.collect())
    # Day 9 arrives two batches after the watermark (day 10) closed its window; day 20 is still open.
    assert got == [(day(10), 2, 3), (day(11), 1, 16), (day(12), 1, 4)]


def test_critical_alert_fires_once_per_customer(spark, scratch_dir):
    import pyarrow as pa

    from churnscope import schemas

    # Made-up customers: A is month-to-month and new, B is long-standing.
    def customer(cid, tenure):
        row = {f.name: None for f in schemas.CUSTOMERS.fields}
        row.update(customer_id=cid, contract_type="Monthly", tenure_months=tenure, churned=False)
        return tuple(row[f.name] for f in schemas.CUSTOMERS.fields)

    base = cleaning.clean_customer_base(spark.createDataFrame([customer("A", 1), customer("B", 30)], schemas.CUSTOMERS))
    seen = dt.date(2026, 6, 25)
    # (activity_id, customer, calls, tickets, delay, complaints) per arriving file.
    files = [
        [(1, "A", 5, 6, 20, 3), (2, "B", 100, 0, 0, 0)],  # A scores 9 (Critical), B 3
        [(3, "A", 1000, 0, 0, 0), (4, "A", 1000, 0, 0, 0), (5, "A", 1000, 0, 0, 0)],  # A falls to 7
        [(6, "A", 0, 0, 100, 0), (7, "A", 0, 0, 100, 0), (8, "A", 0, 0, 100, 0)],  # A back to 8
    ]
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    for n, rows in enumerate(files):
        table = pa.table(
            {
                "activity_id": pa.array([r[0] for r in rows], pa.int64()),
                "customer_id": [r[1] for r in rows],
                "activity_date": pa.array([seen] * len(rows)),
                "calls_made": pa.array([r[2] for r in rows], pa.int32()),
                "support_tickets": pa.array([r[3] for r in rows], pa.int32()),
                "payment_delay_days": pa.array([r[4] for r in rows], pa.int32()),
                "complaints_filed": pa.array([r[5] for r in rows], pa.int32()),
            }
        )
        path = os.path.join(landing, f"a-{n}.parquet")
        pq.write_table(table, path)
        os.utime(path, (time.time() - 100 + n, time.time() - 100 + n))
    alerts = f"{scratch_dir}/alerts"
    scores = scoring.refresh_scores(
        spark, base, landing, f"{scratch_dir}/t", f"{scratch_dir}/c", AS_OF, "a-*.parquet",
        alerts=alerts, max_files_per_trigger=1,
    )
    final = {r.customer_id: (r.final_risk_score, r.risk_category) for r in scores.collect()}
    assert final == {"A": (8, "Critical"), "B": (3, "Low")}
    raised = [(r.customer_id, r.final_risk_score, r.alerted_in_batch) for r in scoring.read_alerts(spark, alerts).collect()]
    assert raised == [("A", 9, 0)]


def test_continuous_ingest_starts_on_an_empty_landing_folder(spark, folder, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    table = f"{scratch_dir}/t"
    first = usage.ingest_usage(spark, landing, table, f"{scratch_dir}/c", "usage_activity-*.parquet", continuous="1 second")
    try:
        assert first.count() == 0
        _land(_split(os.path.join(folder, "usage_activity.parquet"), landing, "usage_activity", 2, 0))
        for query in spark.streams.active:
            query.processAllAvailable()
    finally:
        for query in spark.streams.active:
            query.stop()
    _, expected = duck_rows(duck(folder), "SELECT DISTINCT * FROM usage_activity")
    ok, why = same_multiset(spark_rows(usage.read_ingested(spark, table)), expected)
    assert ok, why


def test_scores_take_more_tasks_as_tables_grow(spark, scratch_dir, monkeypatch):
    from churnscope.plans import jobs

    monkeypatch.setattr("churnscope.functions.rows.ROWS_PER_TASK", 20)
    # Made-up customers with usage on each of seven days, every row delivered twice.
    people = spark.range(400).selectExpr("concat('c', id) AS customer_id", "'Monthly' AS contract_type", "7 AS tenure_months")
    people.write.parquet(f"{scratch_dir}/customers.parquet")
    rows = spark.range(2800).selectExpr(
        "id AS activity_id",
        "concat('c', id div 7) AS customer_id",
        "date_add(DATE'2026-06-01', CAST(id % 7 AS INT)) AS activity_date",
        "CAST(id % 60 AS INT) AS calls_made",
        "1 AS complaints_filed",
    )
    rows.union(rows).write.parquet(f"{scratch_dir}/usage_activity.parquet")
    found = jobs.run_stream_risk_refresh(spark, scratch_dir)
    ok, why = same_multiset(spark_rows(found), spark_rows(jobs.run_customer_risk_scores(spark, scratch_dir)))
    assert ok, why
    assert found.rdd.getNumPartitions() == 1 + 2 * 400 // 20
    # A task writes a file of its own: far more of them than the session's shuffles have partitions.
    stored = jobs.stored(spark, scratch_dir, "stream", "risk_refresh")
    for name, tasks in (("base", 21), ("table-rows", 281), ("table-additions", 141)):
        assert tasks * 0.8 < len(spark.read.parquet(f"{stored}/{name}").inputFiles()) <= tasks, name
