"""Where stored tables live and how they are written.

Stored tables go to a shared folder that every executor can reach. The root
is the session setting ``churnscope.storage.dir`` when present, otherwise the
cluster's checkpoint folder (``spark.checkpoint.dir``). Only a session that
runs in one process may go without either and use its SQL warehouse folder; on
a cluster that could be a machine's own disk. Writes replace the
whole table (or one partition of it), so running a job again over the same
input yields the same table, and a job stopped half way is repaired by
running it again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORAGE_CONF = "churnscope.storage.dir"


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf
    live = spark.sparkContext.getCheckpointDir()
    return live or None


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Names a checkpoint folder below the storage root when the session has none."""
    if not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(table_location(spark, "checkpoints"))


def storage_root(spark: SparkSession) -> str:
    """Root folder of stored tables, from the session's settings."""
    root = spark.conf.get(STORAGE_CONF, None) or checkpoint_root(spark)
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise ValueError(f"no shared storage folder: set {STORAGE_CONF} or spark.checkpoint.dir")
    return root.rstrip("/")


def table_location(spark: SparkSession, *parts: str) -> str:
    """Path of a stored table below the storage root, such as ``scores/customer_risk_scores``."""
    return "/".join([storage_root(spark), "churnscope", *parts])


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> DataFrame:
    """Writes ``df`` as Parquet at ``path`` and returns the stored table read back.

    Overwrite is not atomic for concurrent readers of the same path: a reader
    that lists the folder mid-write may see no files.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_bucketed(df: DataFrame, path: str, name: str, key: str = "customer_id", buckets: int | None = None) -> DataFrame:
    """Stores ``df`` at ``path`` bucketed and sorted by ``key`` and registers it as table ``name``.

    Joins on ``key`` against a table with as many buckets as the session's
    shuffle partitions (the default here) shuffle only the other side, so a
    micro-batch or a small result joined to a large customer table moves the
    small side only. Returns the registered table.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Dealt out by the key first, each task writes the file of its own bucket only. Rows without a key
    # share a bucket too, but many tasks write them.
    spread = F.coalesce(F.col(key).cast("string"), F.xxhash64(*df.columns).cast("string"))
    (
        df.repartition(n, spread)
        .write.mode("overwrite")
        .bucketBy(n, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(name)
    )
    return spark.table(name)
