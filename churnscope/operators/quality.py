"""Integrity audits: the primary and foreign keys the schema declares, re-aimed as reports.

Parquet enforces no key, so instead of rejecting rows at write time these
jobs list what a constraint would have rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Every repeated key value with its row count, plus one row for NULL keys if any exist.

    Keys are compared exactly. Partial aggregation collapses each key on the
    map side, so a hot key costs no more than a cold one.
    """
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where((F.col("row_count") > 1) | F.col(key).isNull())
    )


def find_duplicates(customers: DataFrame) -> DataFrame:
    """Customer ids held by two or more rows, with their row count (NULL ids form one group)."""
    return customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)


def orphan_rows(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows whose non-NULL ``customer_id`` matches no customer, compared exactly.

    One anti join at any size: at run time it becomes a broadcast join if the
    measured customer ids are small, and otherwise a hot id's partition is
    split. Rows with a NULL id are not orphans.
    """
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull())
    return fact.where(F.col("customer_id").isNotNull()).join(known, "customer_id", "left_anti").select(*fact.columns)


def null_audit(customers: DataFrame, usage: DataFrame) -> DataFrame:
    """NULL counts of the critical columns in long form: ``table_name, column_name, null_count``.

    One aggregate pass per table, unpivoted, rather than one scan per column.
    """

    def audit(df: DataFrame, table: str, columns: tuple[str, ...]) -> DataFrame:
        counts = df.agg(
            *[F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("long").alias(c) for c in columns]
        )
        return counts.unpivot([], list(columns), "column_name", "null_count").select(
            F.lit(table).alias("table_name"),
            "column_name",
            F.coalesce(F.col("null_count"), F.lit(0)).cast("long").alias("null_count"),
        )

    return audit(customers, "customers", ("customer_id", "tenure_months", "monthly_charges")).unionByName(
        audit(usage, "usage_activity", ("customer_id", "calls_made", "data_used_gb"))
    )
