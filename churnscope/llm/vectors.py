"""Vectors in blocks: the form in which the vector searches move and compare them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one block, at most.
BLOCK_ROWS = 4096


def usable(embedding: Column) -> Column:
    """True for vectors without NULL, NaN or infinite components."""
    number = embedding.cast("array<double>")
    broken = F.exists(number, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(number) > 0) & ~broken, F.lit(False))


def of_common_length(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the usable vectors that have the most common length."""
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    common = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("embedding") == (common["length"] if common else 0))


def pack(ids: np.ndarray, values: np.ndarray) -> dict:
    """A block's ids and vectors as bytes."""
    return {"ids": ids.astype("<i8").tobytes(), "vectors": values.astype("<f8").tobytes()}


def unpack(ids: bytes, values: bytes) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(ids, "<i8")
    return found, np.frombuffer(values, "<f8").reshape(len(found), -1)


def first_distinct(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indices of the ``k`` lowest different (score, id), in order."""
    order = np.lexsort((ids, scores))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(scores[order]) != 0) | (np.diff(ids[order]) != 0)
    return order[new][:k]


def gather(batches: Iterator[pd.DataFrame], rows: int = BLOCK_ROWS) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in frames of ``rows`` each; the last has what is left."""
    held, count = [], 0
    for batch in batches:
        while len(batch):
            part, batch = batch.iloc[: rows - count], batch.iloc[rows - count :]
            held.append(part)
            count += len(part)
            if count == rows:
                yield pd.concat(held)
                held, count = [], 0
    if held:
        yield pd.concat(held)


def nearest_first(found: DataFrame, k: int, best: Column) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's first ``k`` by ``best``, ties by vec_id.

    A vector that is found twice for a query counts once.
    """
    order = Window.partitionBy("query_id").orderBy(best, "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
