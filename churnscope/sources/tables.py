"""Readers of the raw landing files with their declared schemas.

A landing folder holds one Parquet file (or folder of files) per table, named
``<table>.parquet``. Readers never infer types: they apply the declared
``StructType`` so that a column missing from a file reads as NULL and a
column of another type fails the read instead of silently changing meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnscope import schemas


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def stream_source(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str]:
    """Folder and file-name pattern from which a stream reads a table, stored as a file or a folder.

    Fails if the table does not exist.
    """
    path = table_path(data_dir, table)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{table}.parquet"):
        return data_dir, f"{table}.parquet"
    return path, "*.parquet"


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads Parquet at ``path`` with ``schema``; absent columns read as NULL."""
    return spark.read.schema(schema).parquet(path)


def present_columns(spark: SparkSession, path: str) -> set[str]:
    """Column names the stored files actually carry (read from the Parquet footers)."""
    return set(spark.read.parquet(path).columns)


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "customers"), schemas.CUSTOMERS)


def usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "usage_activity"), schemas.USAGE)


def billing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "billing_history"), schemas.BILLING)


def customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "customer_updates"), schemas.CUSTOMER_UPDATES)
