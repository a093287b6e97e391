"""Published tables: month-partitioned usage, clustered extracts and the daily snapshot.

Physical layout replaces the indexes and range partitions a database would
use: Parquet files range-clustered and sorted on the look-up columns let
readers skip row groups by their min/max statistics, and month folders let
readers skip whole directories.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope import schemas
from churnscope.functions.rows import one_per_delivery
from churnscope.operators.cleaning import early_churners
from churnscope.operators.metrics import daily_snapshot
from churnscope.operators.usage_ids import USABLE, judged_usage
from churnscope.plans.storage import write_table

USAGE_BY_MONTH = T.StructType([*schemas.USAGE.fields, T.StructField("usage_month", T.DateType())])


def partition_usage(usage: DataFrame, path: str) -> DataFrame:
    """Stores every usage row, repeats included, in one folder per activity month.

    Rows are range-partitioned on ``(usage_month, customer_id, activity_id)``
    before the write, so a large month, and a single customer's many rows in
    it, are spread over many tasks (not hashed into one), and each task writes
    few month folders. NULL dates go to the NULL folder.
    """
    by_month = usage.select(*schemas.USAGE_COLUMNS, F.trunc("activity_date", "month").alias("usage_month"))
    clustered = by_month.repartitionByRange("usage_month", "customer_id", "activity_id").sortWithinPartitions(
        "usage_month", "customer_id"
    )
    write_table(clustered, path, partition_by=["usage_month"])
    return by_month.sparkSession.read.schema(USAGE_BY_MONTH).parquet(path)


def read_usage_range(spark: SparkSession, path: str, start: dt.date, end: dt.date) -> DataFrame:
    """Stored usage with ``start <= activity_date < end``.

    The filter on ``usage_month`` prunes month folders; the date filter alone
    would not, as the folder value is not the date.
    """
    stored = spark.read.schema(USAGE_BY_MONTH).parquet(path)
    first_month = F.trunc(F.lit(start), "month")
    return stored.where(
        (F.col("usage_month") >= first_month)
        & (F.col("usage_month") < F.lit(end))
        & (F.col("activity_date") >= F.lit(start))
        & (F.col("activity_date") < F.lit(end))
    )


def clustered_extract(
    df: DataFrame,
    path: str,
    sort_by: Sequence[Column],
    columns: Sequence[str] | None = None,
    where: Column | None = None,
    tie_breaker: str | None = "customer_id",
) -> DataFrame:
    """Stores a filtered, projected extract range-clustered and sorted on ``sort_by``.

    ``repartitionByRange`` gives each file a contiguous key range and
    ``sortWithinPartitions`` orders each file, so readers of any one file see
    that order and Parquet statistics prune the rest. ``tie_breaker`` (a
    unique column appended to the key) lets the sampled range bounds split a
    very frequent key value across several files instead of one.
    """
    out = df if where is None else df.where(where)
    if columns is not None:
        out = out.select(*columns)
    keys = [*sort_by, F.col(tie_breaker).asc_nulls_last()] if tie_breaker else list(sort_by)
    out = out.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return write_table(out, path)


def billing_by_customer_extract(billing: DataFrame, path: str) -> DataFrame:
    """Bills once per ``billing_id``, clustered by customer and month: one customer's payment history."""
    return clustered_extract(
        one_per_delivery(billing),
        path,
        [F.col("customer_id").asc_nulls_last(), F.col("billing_month").asc_nulls_last()],
        tie_breaker="billing_id",
    )


def repair_usage_customers(usage: DataFrame, customers: DataFrame, path: str) -> DataFrame:
    """Stores usage of known customers and the quarantine of other usage as two tables, and returns both read back.

    They lie side by side in ``path``, as ``stored_as=usage`` and ``stored_as=quarantine``, and can each be read alone.
    Misspelt ids are repaired, see :func:`churnscope.operators.usage_ids.judged_usage`. One write makes both tables,
    so every ``activity_id`` is in exactly one.
    """
    judged = judged_usage(usage, customers)
    place = F.when(F.col("id_status").isin(*USABLE), "usage").otherwise("quarantine")
    return write_table(judged.withColumn("stored_as", place), path, partition_by=["stored_as"]).select(*judged.columns)


def usage_by_customer_extract(usage: DataFrame, path: str) -> DataFrame:
    """Usage once per ``activity_id``, clustered by customer and newest activity first."""
    return clustered_extract(
        one_per_delivery(usage),
        path,
        [F.col("customer_id").asc_nulls_last(), F.col("activity_date").desc_nulls_last()],
        tie_breaker="activity_id",
    )


def churned_tenure_extract(base: DataFrame, path: str) -> DataFrame:
    """Covering extract for early-churn questions, sorted by churn flag and tenure."""
    return clustered_extract(
        base,
        path,
        [F.col("churned").asc_nulls_last(), F.col("tenure_months").asc_nulls_last()],
        columns=["customer_id", "churned", "tenure_months", "monthly_charges", "contract_type"],
    )


def signup_ordered_extract(base: DataFrame, path: str) -> DataFrame:
    """All cleaned customers clustered by signup date, newest first."""
    return clustered_extract(base, path, [F.col("signup_date").desc_nulls_last()])


def active_customer_extract(base: DataFrame, path: str) -> DataFrame:
    """Active customers' contract, tenure and charge, clustered in that order."""
    return clustered_extract(
        base,
        path,
        [
            F.col("contract_type").asc_nulls_last(),
            F.col("tenure_months").asc_nulls_last(),
            F.col("monthly_charges").asc_nulls_last(),
        ],
        columns=["customer_id", "contract_type", "tenure_months", "monthly_charges"],
        where=F.col("churned") == F.lit(False),
    )


def active_tenure_extract(base: DataFrame, path: str) -> DataFrame:
    """Active customers' tenure, clustered by id: looking up one subscriber reads one file."""
    return clustered_extract(
        base,
        path,
        [F.col("customer_id").asc_nulls_last(), F.col("tenure_months").asc_nulls_last()],
        columns=["customer_id", "tenure_months"],
        where=F.col("churned") == F.lit(False),
        tie_breaker=None,
    )


def early_churners_extract(base: DataFrame, path: str, months: int = 6) -> DataFrame:
    """Stores the early churners (churned with tenure below ``months``)."""
    return write_table(early_churners(base, months), path)


def refresh_snapshot(base: DataFrame, as_of: dt.date, path: str) -> DataFrame:
    """Recomputes the daily snapshot and replaces the stored one-row table; no history is kept."""
    return write_table(daily_snapshot(base, as_of).coalesce(1), path)
