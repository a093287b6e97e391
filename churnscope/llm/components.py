"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.corpus import store


def connected_components(links: DataFrame, folder: str, name: str = "components") -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), component being its smallest node.

    Each step points nodes at the smallest neighbour they know; the links
    turn into one star per component after a number of steps that grows with
    the logarithm of the longest chain. Every step is stored, so neither a
    long lineage nor the driver ever holds the graph. Links of a node to
    itself, or with a NULL end, are ignored.
    """
    stars = store(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(),
        folder,
        f"{name}-0",
    )
    step, before = 0, _fingerprint(stars)
    while before[0]:
        step += 1
        stars = store(_small_star(_large_star(stars)), folder, f"{name}-{step}")
        now = _fingerprint(stars)
        if now == before:
            break
        before = now
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select("node", F.col("low").alias("component")).union(roots)


def _fingerprint(stars: DataFrame) -> tuple[int, int]:
    """Number of links and an order-free checksum over them."""
    row = stars.agg(
        F.count("*").alias("links"), F.expr("bit_xor(xxhash64(node, low))").alias("checksum")
    ).first()
    return row["links"], row["checksum"]


def _large_star(stars: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node around it."""
    both = stars.select("node", F.col("low").alias("other")).union(stars.select(F.col("low"), F.col("node")))
    lowest = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.join(lowest, "node")
        .where("other > node")
        .select(F.col("other").alias("node"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _small_star(stars: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    lowest = stars.groupBy("node").agg(F.min("low").alias("least"))
    moved = (
        stars.join(lowest, "node").where("low <> least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    )
    return lowest.select("node", F.col("least").alias("low")).union(moved).distinct()
