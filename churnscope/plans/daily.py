"""The daily end-to-end run: load, clean, score, refresh the snapshot, publish the call list.

Every step writes its table and the next step reads it back, so each stage
starts from stored files (lineage is cut at every table) and a run stopped at
any point is completed by running it again: each write replaces its whole
table with the same content.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from churnscope import sources
from churnscope.operators import cleaning, risk
from churnscope.plans import tables
from churnscope.plans.storage import write_bucketed, write_table


def daily_retention_run(
    spark: SparkSession, raw_dir: str, out_dir: str, as_of: dt.date, usage_files: str | None = None
) -> DataFrame:
    """Runs the daily pipeline from ``raw_dir`` into ``out_dir`` and returns the call list.

    Stored tables: ``customers``, ``usage_activity`` (typed, one row per
    activity; ``usage_ingested`` with ``usage_files``), ``clean_customers``, ``customer_risk_scores``,
    ``daily_snapshot`` (one row) and ``retention_targets``. The customer
    and usage extracts are reloaded whole, as either may have been replaced
    under its old name. For a landing folder whose files never change once they
    have arrived, ``usage_files`` names them by a pattern: then only new files
    are read and checked against the stored id ranges they touch. The load time stamped on customers lacking ``created_at`` is
    midnight of ``as_of``, so a rerun stores the same rows.
    """
    from churnscope.streaming.usage import ingest_usage

    out = out_dir.rstrip("/")
    loaded_at = dt.datetime.combine(as_of, dt.time())
    customers = sources.load_customers(
        spark, sources.table_path(raw_dir, "customers"), f"{out}/customers", loaded_at
    )
    if usage_files:
        usage = ingest_usage(spark, raw_dir, f"{out}/usage_ingested", f"{out}/checkpoints/usage_activity", usage_files)
    else:
        usage = sources.load_usage(spark, sources.table_path(raw_dir, "usage_activity"), f"{out}/usage_activity")
    # Customers and scores are bucketed alike on the id, so scoring shuffles
    # only the usage aggregate and the call list joins them without a shuffle.
    tag = hashlib.sha1(out.encode()).hexdigest()[:12]
    base = write_bucketed(cleaning.clean_customer_base(customers), f"{out}/clean_customers", f"churnscope_{tag}_clean")
    # The loaded usage table already holds one row per activity.
    scores = write_bucketed(
        risk.customer_risk_scores(base, usage, as_of, deduplicated=True),
        f"{out}/customer_risk_scores",
        f"churnscope_{tag}_scores",
    )
    tables.refresh_snapshot(base, as_of, f"{out}/daily_snapshot")
    return write_table(risk.retention_targets(scores, base).coalesce(1), f"{out}/retention_targets")
