"""Shared pieces of the corpus operators: stored intermediate tables, labelled samples."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.plans.storage import table_location

#: Labelled rows a classifier is fitted on, at most; every other row only gets scored.
TRAINING_ROWS = 12_000

#: Values that the hash of a document id is reduced to when sampling labelled rows.
_HASH_SLOTS = 1 << 20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A corpus table, stored as ``<name>.parquet`` (a file or a folder) below ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the shared storage root, so that no two runs meet."""
    return table_location(spark, "corpus", f"{name}-{uuid.uuid4().hex}")


def store(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Writes ``df`` to shared storage and reads it back: later steps survive a lost executor."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def fold(remainder_of: int):
    """Column: crc32 of the document id as text, modulo ``remainder_of``."""
    return F.crc32(F.col("doc_id").cast("string")) % remainder_of


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, training, rows: int = TRAINING_ROWS) -> DataFrame:
    """About ``rows`` labelled documents as (text, label), chosen by a hash of their id.

    ``training`` is a boolean column over ``doc_id`` that says which labels
    may be learned from. Rows without an id, a label or a text are left out,
    and an id labelled twice counts with its larger label.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & training)
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
    )
    share = min(1.0, rows / max(1, known.count()))
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(_HASH_SLOTS))
    sampled = known.where(slot < int(share * _HASH_SLOTS))
    return documents.select("doc_id", "text").where("text IS NOT NULL").join(sampled, "doc_id").select("text", "label")
