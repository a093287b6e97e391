"""Exact largest inner products with a KD-tree per shard.

Each shard's vectors are split at medians until leaves are small; every node
keeps the tight box around its vectors. The largest inner product a box can
reach bounds all vectors in it, so a search opens the most promising node
first and stops when no open node can beat the k-th score found. Queries are
first run against one shard; the k-th score they find there goes with them to
all others, which then open fewer nodes.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import corpus, vectors

LEAF_ROWS = 128
#: Components are multiplied by this and rounded down, which makes scores exact integers.
SCALE = 256
#: Scaled components are limited to this, so that no product or sum overflows.
LARGEST_COMPONENT = 1e150


class Tree:
    """A KD-tree over one shard; node 0 is the root and leaves have no children."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, leaf_rows: int = LEAF_ROWS) -> None:
        order, spans, self.children = np.arange(len(ids)), [(0, len(ids))], []
        for start, stop in spans:
            rows = order[start:stop]
            extent = np.ptp(x[rows], axis=0)
            if stop - start <= leaf_rows or not extent.any():
                self.children.append(())
                continue
            middle = (stop - start) // 2
            order[start:stop] = rows[np.argpartition(x[rows, extent.argmax()], middle)]
            self.children.append((len(spans), len(spans) + 1))
            spans += [(start, start + middle), (start + middle, stop)]
        self.spans, self.ids, self.x = spans, ids[order], x[order]
        self.low = np.stack([self.x[a:b].min(axis=0) for a, b in spans])
        self.high = np.stack([self.x[a:b].max(axis=0) for a, b in spans])
        self.least_id = [int(self.ids[a:b].min()) for a, b in spans]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest inner product each query can have with each node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query_id: int, query: np.ndarray, bound: np.ndarray, k: int, floor: float) -> list[tuple[float, int]]:
        """The best ``k`` (score, -id) of the shard, as a heap; what scores below ``floor`` may be missing."""
        best: list[tuple[float, int]] = []
        waiting = [(-bound[0], 0)]
        while waiting:
            reach, node = heapq.heappop(waiting)
            if -reach < floor:
                break
            if len(best) == k and (-reach, -self.least_id[node]) <= best[0]:
                continue
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(waiting, (-bound[child], child))
                continue
            start, stop = self.spans[node]
            scores, ids = self.x[start:stop] @ query, self.ids[start:stop]
            hopeful = (scores >= (best[0][0] if len(best) == k else floor)) & (ids != query_id)
            rows = np.flatnonzero(hopeful)
            for i in rows[vectors.first_distinct(-scores[rows], ids[rows], k)]:
                entry = (float(scores[i]), -int(ids[i]))
                if entry in best:
                    continue
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)
        return best


def largest_products(embeddings: DataFrame, queries, k: int, folder: str | None = None) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` largest inner products of each query, exactly.

    ``queries`` is a boolean column over ``embeddings`` (vec_id, embedding).
    Scores are over the scaled and rounded components. Vectors that are NULL,
    not finite or of another length than most take no part, and neither do
    rows without an id. Rows that repeat an id count once when they score
    alike, and are never found by that id's query. Scores are exact up to
    2^53; larger ones are rounded like doubles and end at the limits of a long.
    """
    folder = folder or corpus.run_folder(embeddings.sparkSession, "product-search")

    def block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in vectors.gather(batches):
            with np.errstate(over="ignore"):
                x = np.clip(np.floor(SCALE * np.stack(batch["embedding"].to_numpy())), -LARGEST_COMPONENT, LARGEST_COMPONENT)
            ids, asked = batch["vec_id"].to_numpy(), batch["asked"].to_numpy(bool)
            found = [{"kind": "rows"} | vectors.pack(ids, x)]
            if asked.any():
                found.append({"kind": "queries"} | vectors.pack(ids[asked], x[asked]))
            yield pd.DataFrame(found)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        built: tuple[bytes, Tree | None] = (b"", None)
        for batch in batches:
            for q_ids, q_vectors, q_floor, ids, x in zip(*(batch[c] for c in pair_columns), strict=True):
                if built[0] != ids:
                    built = ids, Tree(*vectors.unpack(ids, x))
                asking, q = vectors.unpack(q_ids, q_vectors)
                floor = np.full(len(asking), -np.inf) if q_floor is None else np.frombuffer(q_floor, "<f8")
                found, limits = [], np.full(len(asking), -np.inf)
                for i, bound in enumerate(built[1].bounds(q)):
                    best = built[1].search(int(asking[i]), q[i], bound, k, floor[i])
                    if len(best) == k:
                        limits[i] = best[0][0]
                    found += [(int(asking[i]), -v, max(-(2**63), min(int(s), 2**63 - 1))) for s, v in best]
                yield pd.DataFrame(
                    {
                        "found": [[{"query_id": a, "vec_id": b, "score": c} for a, b, c in found]],
                        "q_ids": [q_ids], "q_vectors": [q_vectors], "q_floor": [limits.astype("<f8").tobytes()],
                    }
                )

    pair_columns = ["q_ids", "q_vectors", "q_floor", "ids", "vectors"]
    pair_schema = "found array<struct<query_id:long,vec_id:long,score:long>>, q_ids binary, q_vectors binary, q_floor binary"
    rows = vectors.of_common_length(embeddings).select("vec_id", "embedding", F.coalesce(queries, F.lit(False)).alias("asked"))
    blocks = corpus.store(rows.mapInPandas(block, "kind string, ids binary, vectors binary"), folder, "blocks")
    shards = blocks.where("kind = 'rows'").select("ids", "vectors")
    asking = blocks.where("kind = 'queries'").select(
        F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"), F.lit(None).cast("binary").alias("q_floor")
    )
    # The query set meets all rows block by block: a pair below is one block of queries and one shard. Tasks read
    # both from storage, so pairs are never moved, and take a shard's queries one after the other, as building its
    # tree takes longest.
    first = asking.join(shards.limit(1)).select(pair_columns).mapInPandas(search, pair_schema)
    informed = corpus.store(first.drop("found"), folder, "queries")
    found = shards.hint("shuffle_replicate_nl").join(informed).select(pair_columns).mapInPandas(search, pair_schema)
    return vectors.nearest_first(found.select(F.inline("found")), k, F.desc("score"))


def largest_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 largest inner products of every fiftieth vector of ``embeddings``."""
    embeddings = corpus.table(spark, data_dir, "embeddings")
    return largest_products(embeddings, F.col("vec_id") % 50 == 0, 5)
