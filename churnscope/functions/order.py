"""Neighbours in the order of a whole table, without sorting any group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_nearest(
    df: DataFrame, keys: Sequence[str], before: Mapping[str, Column] | None = None, after: Mapping[str, Column] | None = None
) -> DataFrame:
    """Adds the nearest non-NULL value of each expression in the rows ``before`` and ``after`` a row.

    Rows are ordered by ``keys``, which must be unique together. The table is dealt out by ranges of the
    keys, so that rows with one customer, however many, are spread over several tasks. Each row looks for a value
    within its range; where there is none, the value comes from the nearest range that has one, by a table of one row
    per range. Values reach across customers: compare a key that the value carries. The ranges are fixed by a reliable
    checkpoint (``spark.checkpoint.dir``).
    """
    before, after = dict(before or {}), dict(after or {})
    values = before | after
    ordered = (
        df.select("*", *[v.alias(name) for name, v in values.items()])
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )
    in_range = Window.partitionBy("_range")
    rows_before = in_range.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    # Backwards, so that each row extends the frame of the one before it.
    rows_after = in_range.orderBy(*[F.col(k).desc() for k in keys]).rowsBetween(Window.unboundedPreceding, -1)
    place = lambda name: F.when(F.col(name).isNotNull(), F.struct(*keys))
    edges = ordered.groupBy("_range").agg(
        *[F.max_by(name, place(name)).alias(name) for name in before], *[F.min_by(name, place(name)).alias(name) for name in after]
    )
    ranges_before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges_after = Window.orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = edges.select(
        "_range",
        *[F.last(name, ignorenulls=True).over(ranges_before).alias(f"_{name}") for name in before],
        *[F.last(name, ignorenulls=True).over(ranges_after).alias(f"_{name}") for name in after],
    )
    local = ordered.select(
        "_range",
        *df.columns,
        *[F.last(name, ignorenulls=True).over(rows_before).alias(name) for name in before],
        *[F.last(name, ignorenulls=True).over(rows_after).alias(name) for name in after],
    )
    return local.join(F.broadcast(carried), "_range").select(
        *df.columns, *[F.coalesce(name, f"_{name}").alias(name) for name in values]
    )
