"""Gives usage with a misspelt customer id back to its customer."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions import trim_spaces
from churnscope.functions.rows import one_per_delivery
from churnscope.schemas import USAGE_COLUMNS

#: Statuses of usage that belongs to a known customer.
USABLE = ("exact", "repaired")


def spelling_key(customer_id: Column) -> Column:
    """An id without leading and trailing spaces and regardless of the case of A-Z."""
    return F.translate(trim_spaces(customer_id), string.ascii_uppercase, string.ascii_lowercase)


def repaired_ids(ids: DataFrame, customers: DataFrame) -> DataFrame:
    """(customer_id, known_id) for the distinct ``ids`` that no customer has exactly.

    ``known_id`` is the only customer whose id is spelt alike, or NULL if there is none or more than one.
    """
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    alike = known.groupBy(spelling_key(F.col("customer_id")).alias("key")).agg(
        F.when(F.count(F.lit(1)) == 1, F.min("customer_id")).alias("known_id")
    )
    others = ids.where(F.col("customer_id").isNotNull()).distinct().join(known, "customer_id", "left_anti")
    return others.withColumn("key", spelling_key(F.col("customer_id"))).join(alike, "key", "left").select("customer_id", "known_id")


def judged_usage(usage: DataFrame, customers: DataFrame) -> DataFrame:
    """Usage once per ``activity_id`` with ``id_status``, misspelt customer ids replaced by the known ones.

    ``exact`` ids are known as they are; ``repaired`` ones match exactly one known id when spaces around and the case of A-Z
    are ignored; others are ``unknown``, NULL is ``missing``. Each distinct id is judged once, and usage is joined with the
    ids that need a change only, a small part, which is broadcast if its measured size allows.
    """
    changes = repaired_ids(usage.select("customer_id"), customers).select(
        F.col("customer_id").alias("delivered"), "known_id", F.lit(True).alias("inexact")
    )
    rows = one_per_delivery(usage.select(*USAGE_COLUMNS))
    status = (
        F.when(F.col("customer_id").isNull(), "missing")
        .when(F.col("inexact").isNull(), "exact")
        .when(F.col("known_id").isNull(), "unknown")
        .otherwise("repaired")
    )
    return rows.join(changes, F.col("customer_id") == F.col("delivered"), "left").select(
        *[F.coalesce("known_id", "customer_id").alias(c) if c == "customer_id" else F.col(c) for c in USAGE_COLUMNS],
        status.alias("id_status"),
    )
