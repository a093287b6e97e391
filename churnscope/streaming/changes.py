"""The customer change feed applied continuously to the customer table.

Streaming state keeps, per customer, the latest change by
``(changed_at, update_id)`` (a ``max_by`` aggregate), so a change that arrives
late with an older time never replaces a newer one, and a repeated delivery
changes nothing. Each micro-batch rewrites only the customers it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope import schemas
from churnscope.streaming.common import DELETED_COLUMN, read_latest, read_stream, run, write_version

MERGED = T.StructType([*schemas.CUSTOMERS.fields, T.StructField(DELETED_COLUMN, T.BooleanType())])
INITIAL_VERSION = -1


def _merged_rows(base: DataFrame, last: DataFrame) -> DataFrame:
    """Base rows of the touched customers with their latest change applied, or a tombstone."""
    changed = last.select(
        "customer_id", F.col("op").alias("_op"), *[F.col(c).alias(f"_new_{c}") for c in schemas.UPDATE_COLUMNS]
    )
    joined = changed.join(base.where(F.col("customer_id").isNotNull()), "customer_id", "left")
    cols = []
    for c in schemas.CUSTOMER_COLUMNS:
        if c in schemas.UPDATE_COLUMNS:
            cols.append(F.when(F.col("_op") == "upsert", F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols, (F.col("_op") == "delete").alias(DELETED_COLUMN))


def merge_customer_updates(
    spark: SparkSession,
    base: DataFrame,
    landing_dir: str,
    table: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    continuous: str | None = None,
) -> DataFrame:
    """Keeps ``table`` equal to the customers with every change seen so far merged in.

    ``base`` is the cleaned customer table (ideally stored and read back);
    it is written once as the initial version.
    """
    write_version(
        base.where(F.col("customer_id").isNotNull()).select(*schemas.CUSTOMER_COLUMNS, F.lit(False).alias(DELETED_COLUMN)),
        table,
        INITIAL_VERSION,
    )
    image = F.struct(F.col("op"), *[F.col(c) for c in schemas.UPDATE_COLUMNS])
    latest = (
        read_stream(spark, landing_dir, schemas.CUSTOMER_UPDATES, file_glob, max_files_per_trigger)
        .groupBy("customer_id")
        .agg(F.max_by(image, F.struct("changed_at", "update_id")).alias("last"))
        .select("customer_id", "last.*")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_version(_merged_rows(base, batch), table, batch_id)

    run(latest.writeStream.outputMode("update").foreachBatch(handle), checkpoint, continuous)
    return read_latest(spark, table, MERGED, ["customer_id"]).select(*schemas.CUSTOMER_COLUMNS)
