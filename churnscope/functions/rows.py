"""Row-set helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def one_per_delivery(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keeps one copy of rows delivered more than once.

    The raw tables promise that rows sharing a key (``activity_id``,
    ``billing_id``, ``update_id``) are identical copies, so removing repeated
    rows over the projected ``columns`` (which include the key) is the same
    as keeping one row per key. Projecting first keeps the shuffle narrow,
    and ``distinct`` plans a hash aggregate on a uniformly spread key,
    whereas ``dropDuplicates`` on string columns falls back to a sort-based
    aggregate over the whole input.
    """
    projected = df if columns is None else df.select(*columns)
    return projected.distinct()


#: Rows that a task gets when a table is dealt out by its size.
ROWS_PER_TASK = 250_000


def tasks_for(rows: int) -> int:
    """How many tasks a table of ``rows`` rows is dealt out to."""
    return 1 + rows // ROWS_PER_TASK


def dealt_out(df: DataFrame, rows: int, *key: str) -> DataFrame:
    """Brings rows with equal ``key`` together, in as many partitions as ``rows``, their number, calls for.

    Grouping or removing repeats by these columns (or more) then needs no further shuffle, and the memory that a
    task takes for it stays the same however large the table grows. No ``key`` may hold a large share of the rows.
    """
    return df.repartition(tasks_for(rows), *key)
