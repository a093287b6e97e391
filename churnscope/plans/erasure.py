"""Erases every trace of deleted customers from the stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.operators.usage_ids import spelling_key
from churnscope.plans.storage import write_table

CHANGES = "customer_updates"


def deleted_customers(updates: DataFrame) -> DataFrame:
    """(key): the customers whose last change is a ``delete``, by :func:`churnscope.operators.usage_ids.spelling_key`."""
    last = F.max_by("op", F.struct("changed_at", "update_id"))
    return updates.groupBy(spelling_key(F.col("customer_id")).alias("key")).agg(last.alias("op")).where("op = 'delete'").select("key")


def erase_deleted_customers(tables: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Stores each of ``tables`` below ``path`` without the rows of deleted customers, and reports what was erased.

    Ids count as a customer's regardless of spaces around them and of the case of A-Z. Of the change feed
    (``customer_updates``), which says who is deleted, the ``delete`` changes stay as the record of the deletion. All
    other rows stay as they are. The list of deleted customers is stored once; each table is written in one pass, and
    where the list is small it is broadcast. Running again, also over the stored tables, changes nothing.
    """
    deleted = write_table(deleted_customers(tables[CHANGES]), f"{path}/deleted_customers")
    reports = []
    for name, table in tables.items():
        named = spelling_key(table["customer_id"]) == deleted["key"]
        erased = named & (table["op"] != "delete") if name == CHANGES else named
        kept = write_table(table.join(deleted, erased, "left_anti"), f"{path}/{name}")
        counts = table.agg(F.count(F.lit(1)).alias("rows_before")).join(kept.agg(F.count(F.lit(1)).alias("rows_after")))
        reports.append(
            counts.select(F.lit(name).alias("table_name"), "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("rows_erased"), "rows_after")
        )
    return reduce(DataFrame.union, reports)
