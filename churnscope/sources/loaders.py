"""Typed ingest of the raw extracts into stored tables.

Each loader reads the landing file with its declared schema, checks what the
database schema would have enforced (string lengths, required values, allowed
codes), keeps one row per key where the table has one, and replaces the
stored table. Checks run inline as ``raise_error`` inside the written
projection, so validation costs no extra pass over the data and a bad value
fails the write job before any output is committed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import schemas
from churnscope.functions.rows import one_per_delivery
from churnscope.plans.storage import write_table
from churnscope.sources.tables import present_columns, read_declared


def _checked_length(col: str, limit: int) -> Column:
    c = F.col(col)
    return (
        F.when(
            F.char_length(c) > limit,
            F.raise_error(F.concat(F.lit(f"{col} longer than {limit} characters: "), F.substring(c, 1, 80))),
        )
        .otherwise(c)
        .alias(col)
    )


def check_lengths(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Fails the job on any string longer than its declared character limit."""
    return df.select(*[_checked_length(c, limits[c]) if c in limits else F.col(c) for c in df.columns])


def conform_customers(df: DataFrame, loaded_at: dt.datetime, has_created_at: bool = True) -> DataFrame:
    """The 20 typed customer columns; a missing ``created_at`` column becomes the load time."""
    cols = []
    for f in schemas.CUSTOMERS.fields:
        if f.name == "created_at" and not has_created_at:
            cols.append(F.lit(loaded_at.isoformat(sep=" ")).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return check_lengths(df.select(*cols), schemas.CUSTOMER_LIMITS)


def conform_usage(df: DataFrame, present: set[str] | None = None) -> DataFrame:
    """The 9 typed usage columns; a measure column absent from the source is 0 in every row."""
    present = set(df.columns) if present is None else present
    cols = []
    for f in schemas.USAGE.fields:
        if f.name in schemas.USAGE_MEASURES and f.name not in present:
            cols.append(F.lit(0).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return check_lengths(df.select(*cols), schemas.USAGE_LIMITS)


def conform_billing(df: DataFrame) -> DataFrame:
    """The 7 typed billing columns with length checks."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.BILLING.fields]
    return check_lengths(df.select(*cols), schemas.BILLING_LIMITS)


def conform_customer_updates(df: DataFrame) -> DataFrame:
    """The 11 typed change-feed columns; fails on a missing key or an unknown ``op``."""
    cols = []
    for f in schemas.CUSTOMER_UPDATES.fields:
        c = F.col(f.name).cast(f.dataType)
        if f.name in ("update_id", "customer_id", "changed_at", "op"):
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL {f.name} in the change feed"))).otherwise(c)
        if f.name == "op":
            c = F.when(
                ~c.isin("upsert", "delete"),
                F.raise_error(F.concat(F.lit("unknown change op: "), c)),
            ).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def load_customers(spark: SparkSession, source: str, target: str, loaded_at: dt.datetime) -> DataFrame:
    """Stores the typed customers table; every input row is kept, repeats included."""
    has_created = "created_at" in present_columns(spark, source)
    raw = read_declared(spark, source, schemas.CUSTOMERS)
    return write_table(conform_customers(raw, loaded_at, has_created), target)


def load_usage(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Stores one typed usage row per ``activity_id``; repeated deliveries are kept once."""
    present = present_columns(spark, source)
    raw = read_declared(spark, source, schemas.USAGE)
    return write_table(one_per_delivery(conform_usage(raw, present)), target)


def load_billing(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Stores one typed bill per ``billing_id``; values pass through unchanged."""
    raw = read_declared(spark, source, schemas.BILLING)
    return write_table(one_per_delivery(conform_billing(raw)), target)


def load_customer_updates(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Stores the change feed once per ``update_id`` after validating keys and codes."""
    raw = read_declared(spark, source, schemas.CUSTOMER_UPDATES)
    return write_table(one_per_delivery(conform_customer_updates(raw)), target)
