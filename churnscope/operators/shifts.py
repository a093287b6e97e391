"""Finds the day on which a customer's data use shifted to a new level."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.rows import dealt_out, one_per_delivery

#: Days that each level lasts at least.
MIN_DAYS = 3
_SHARES = 10_000


def level_shift(values: Sequence[int], at_least: int = MIN_DAYS) -> tuple[int, int, int] | None:
    """The split of ``values`` into two levels that leaves the least squared deviation, in exact arithmetic.

    Returns how many values come before it, their sum, and the share of the squared deviation that the split
    explains, in ten-thousandths, rounded half up. Of equal splits the earliest counts. None if a part would have
    fewer than ``at_least`` values or all values are equal.
    """
    n, total = len(values), sum(values)
    spread = n * sum(v * v for v in values) - total * total
    if n < 2 * at_least or spread == 0:
        return None
    # With s the sum of the first k values, a split explains (n*s - k*total)^2 / (k * (n-k)) of the spread.
    best, best_size, found, before = -1, 1, (0, 0), 0
    for k, value in enumerate(values[: n - at_least], 1):
        before += value
        explained, size = (n * before - k * total) ** 2, k * (n - k)
        if k >= at_least and explained * best_size > best * size:
            best, best_size, found = explained, size, (k, before)
    return *found, (2 * _SHARES * best + best_size * spread) // (2 * best_size * spread)


_RESULT = pa.schema(
    [
        ("customer_id", pa.string()),
        ("change_date", pa.date32()),
        ("days_before", pa.int64()),
        ("days_after", pa.int64()),
        ("mean_before_gb", pa.float64()),
        ("mean_after_gb", pa.float64()),
        ("explained", pa.int64()),
    ]
)


def _shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            cents = [int(d["cents"]) for d in row["days"]]
            shift = level_shift(cents)
            if shift:
                k, before, share = shift
                after = len(cents) - k
                means = before / (100 * k), (sum(cents) - before) / (100 * after)
                found.append((row["customer_id"], row["days"][k]["day"], k, after, *means, share))
        columns = zip(*found, strict=True) if found else [[] for _ in _RESULT]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _RESULT.types, strict=True)], schema=_RESULT)


def usage_change_points(usage: DataFrame) -> DataFrame:
    """Per customer: the first day of the new level of daily data use, both means, and how clear the shift is.

    The series of a customer is its summed gigabytes per day with data, so it has at most one value per calendar day
    however many rows a customer has: rows are summed up by customer and day before a customer's days meet. Customers
    with fewer than six days or the same use every day have no shift.
    """
    rows = usage.where(F.col("customer_id").isNotNull() & F.col("activity_date").isNotNull() & F.col("data_used_gb").isNotNull())
    rows = rows.select("activity_id", "customer_id", "activity_date", "data_used_gb")
    n = rows.count()
    daily = (
        one_per_delivery(dealt_out(rows, n, "customer_id", "activity_date"))
        .groupBy("customer_id", "activity_date")
        .agg((F.sum("data_used_gb") * 100).cast("decimal(38,0)").alias("cents"))
        .withColumnRenamed("activity_date", "day")
    )
    series = dealt_out(daily, n, "customer_id").groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("day", "cents"))).alias("days"))
    found = series.where(F.size("days") >= 2 * MIN_DAYS).mapInArrow(
        _shifts,
        "customer_id string, change_date date, days_before long, days_after long, mean_before_gb double, mean_after_gb double, explained long",
    )
    share = (F.col("explained").cast("decimal(9,0)") / _SHARES).cast("decimal(5,4)")
    return found.select("customer_id", "change_date", "days_before", "days_after", "mean_before_gb", "mean_after_gb", share.alias("explained_share"))
