"""Stream sources, triggers and keyed tables kept current by micro-batches.

A landing folder receives new Parquet files; a stream reads the files whose
name matches ``file_glob`` in arrival order. Progress and operator state live
in the query's checkpoint folder, so a restarted query resumes where the last
committed micro-batch ended.

Keyed result tables are written merge-on-read: each micro-batch writes the
rows it changed into its own folder ``batch_id=N`` (replacing that folder, so
a replayed batch rewrites the same rows) and readers take each key's row from
the highest batch. Work per batch is proportional to what changed, not to
the table. :func:`compact_latest` folds the versions into one when they pile up.

Repeated deliveries are removed against what is stored, not in streaming
state: see :func:`append_new`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from churnscope.functions.rows import dealt_out, tasks_for

BATCH_COLUMN = "batch_id"
DELETED_COLUMN = "_deleted"
RANGE_COLUMN = "id_bucket"


def read_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streams Parquet files arriving in ``landing_dir`` with the declared ``schema``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)


def run(writer, checkpoint: str, continuous: str | None = None) -> StreamingQuery:
    """Starts a query and returns once the data available now is processed.

    With ``continuous`` unset the query stops there (an incremental batch
    run); with a processing-time interval such as ``"1 minute"`` it keeps
    running in the background and picks up files as they land.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if continuous:
        query = writer.trigger(processingTime=continuous).start()
        query.processAllAvailable()
        return query
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def create_appended(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """An empty table for :func:`append_new` to fill; one that exists keeps its rows."""
    spark.createDataFrame([], _appended(schema)).write.mode("append").partitionBy(RANGE_COLUMN, BATCH_COLUMN).parquet(table)


def _appended(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(RANGE_COLUMN, T.LongType()), T.StructField(BATCH_COLUMN, T.LongType())])


def append_new(rows: DataFrame, batch_id: int, table: str, key: Sequence[str], key_range: Column) -> DataFrame:
    """Stores the distinct ``rows`` whose ``key`` no earlier micro-batch stored, and returns those rows.

    ``key_range`` is a number that follows from the key, such as its month.
    The table is partitioned by it and by micro-batch: a batch looks for its
    keys only in the ranges it touches, however large the table grows, and a
    replayed batch leaves out its own earlier output and overwrites exactly
    that. Only the numbers of the touched ranges and of their rows reach the
    driver; a batch is dealt out by its size, so no single key may hold a
    large share of its rows.
    """
    spark = rows.sparkSession
    stored = spark.read.schema(_appended(rows.schema)).parquet(table)
    ranged = rows.withColumn(RANGE_COLUMN, key_range.cast("long"))
    # As literals the touched ranges prune partitions statically.
    sizes = ranged.groupBy(RANGE_COLUMN).agg(F.count(F.lit(1))).collect()
    touched, size = [r[0] for r in sizes], sum(r[1] for r in sizes)
    once = dealt_out(ranged, size, RANGE_COLUMN, *key).distinct()
    earlier = stored.where(F.col(RANGE_COLUMN).isin(touched) & (F.col(BATCH_COLUMN) < batch_id)).select(RANGE_COLUMN, *key)
    (
        once.join(earlier, [RANGE_COLUMN, *key], "left_anti")
        .withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .select(*stored.columns)
        .repartitionByRange(tasks_for(size), RANGE_COLUMN, *key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(RANGE_COLUMN, BATCH_COLUMN)
        .parquet(table)
    )
    written = spark.read.schema(_appended(rows.schema)).parquet(table)
    return written.where(F.col(BATCH_COLUMN) == batch_id).select(*rows.columns)


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes the rows one micro-batch changed as version ``batch_id`` (replacing a replay)."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={int(batch_id)}")


def read_latest(spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str]) -> DataFrame:
    """Each key's row from its highest version; rows marked deleted are dropped.

    The versions are dealt out by their size: a key has one row in each at most.
    """
    full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    stored = spark.read.schema(full).parquet(path)
    cols = [c for c in stored.columns if c not in key and c != BATCH_COLUMN]
    latest = dealt_out(stored, stored.count(), *key).groupBy(*key).agg(F.max_by(F.struct(*cols), F.col(BATCH_COLUMN)).alias("_row"))
    out = latest.select(*key, "_row.*")
    if DELETED_COLUMN in cols:
        out = out.where(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)
    return out


def compact_latest(spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str], into: str) -> DataFrame:
    """Writes the latest row per key to ``into`` as one version; returns it read back."""
    latest = read_latest(spark, path, schema, key)
    latest.write.mode("overwrite").parquet(into)
    return spark.read.parquet(into)
