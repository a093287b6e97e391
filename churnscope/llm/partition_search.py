"""Approximate nearest neighbours with learned partitions.

The neighbour graph of a sample is cut into parts of equal size that keep
neighbours together. A small classifier learns to name a vector's part. Every
vector is stored in the part it is given; a query visits the parts that the
classifier finds most probable and is compared with all of their vectors. One
that finds too few neighbours there is compared with the whole table.
(After Dong, Indyk, Razenshteyn and Wagner, 2020.)
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import corpus, vectors

#: Vectors the parts are learned from, at most; all vectors are indexed.
SAMPLE_ROWS = 6000
PARTS, NEIGHBOURS = 16, 10
#: A query visits parts until their probabilities add up to this.
COVERED = 0.96
#: Neighbours a task gathers before it keeps the nearest of each query only.
HELD_ROWS = 100_000
EPOCHS, RATE, HIDDEN = 120, 0.01, 64


def neighbour_graph(x: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Indices of each row's nearest other rows."""
    norms = (x**2).sum(axis=1)
    found = np.empty((len(x), min(neighbours, len(x) - 1)), np.int64)
    for at in range(0, len(x), 1024):
        distance = norms - 2 * x[at : at + 1024] @ x.T
        distance[np.arange(len(distance)), np.arange(at, at + len(distance))] = np.inf
        found[at : at + 1024] = np.argpartition(distance, found.shape[1] - 1, axis=1)[:, : found.shape[1]]
    return found


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int = PARTS, rounds: int = 12) -> np.ndarray:
    """A part for each row: halves along main directions, then moves towards the neighbours' parts.

    No part grows beyond its share by more than a tenth.
    """
    part = np.zeros(len(x), np.int64)
    for level in range(int(np.log2(parts))):
        halves = part * 2
        for p in range(2**level):
            rows = np.flatnonzero(part == p)
            if len(rows) > 1:
                centred = x[rows] - x[rows].mean(axis=0)
                along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
                halves[rows[np.argsort(along, kind="stable")[len(rows) // 2 :]]] += 1
        part = halves
    most = int(np.ceil(1.1 * len(x) / parts))
    for _ in range(rounds):
        votes = np.zeros((len(x), parts))
        np.add.at(votes, (np.repeat(np.arange(len(x)), graph.shape[1]), part[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        wanted = votes.argmax(axis=1)
        gain = votes.max(axis=1) - votes[np.arange(len(x)), part]
        sizes = np.bincount(part, minlength=parts)
        moved = 0
        for i in np.argsort(-gain, kind="stable"):
            if gain[i] <= 0:
                break
            if sizes[wanted[i]] < most:
                sizes[part[i]] -= 1
                sizes[wanted[i]] += 1
                part[i], moved = wanted[i], moved + 1
        if not moved:
            break
    return part


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def probabilities(model: dict, x: np.ndarray) -> np.ndarray:
    """How likely each row's neighbours are in each part."""
    return _softmax(np.maximum(x @ model["a"] + model["b"], 0) @ model["c"] + model["d"])


def learn(x: np.ndarray, seed: int = 3) -> dict:
    """Cuts the neighbour graph of ``x`` and fits the classifier to the parts of each row's neighbours."""
    draw = np.random.default_rng(seed)
    width = x.shape[1]
    scale = 1 / max(1e-12, float(np.sqrt((x**2).sum(axis=1).mean())))
    model = {
        "a": draw.normal(0, scale * np.sqrt(2), (width, HIDDEN)), "b": np.zeros(HIDDEN),
        "c": draw.normal(0, np.sqrt(1 / HIDDEN), (HIDDEN, PARTS)), "d": np.zeros(PARTS),
    }
    if len(x) < 2 * PARTS:
        # All parts are equally likely, so that every query visits all of them.
        return model | {"c": np.zeros((HIDDEN, PARTS))}
    graph = neighbour_graph(x)
    part = balanced_parts(x, graph)
    near = np.column_stack([part, graph if graph.size == 0 else part[graph]])
    target = np.stack([(near == p).mean(axis=1) for p in range(PARTS)], axis=1)
    first, second = ({k: np.zeros_like(v) for k, v in model.items()} for _ in "mv")
    step = 0
    for _ in range(EPOCHS):
        order = draw.permutation(len(x))
        for at in range(0, len(x), 512):
            rows = order[at : at + 512]
            hidden = np.maximum(x[rows] @ model["a"] + model["b"], 0)
            error = (_softmax(hidden @ model["c"] + model["d"]) - target[rows]) / len(rows)
            back = (error @ model["c"].T) * (hidden > 0)
            slopes = {"a": x[rows].T @ back, "b": back.sum(axis=0), "c": hidden.T @ error, "d": error.sum(axis=0)}
            step += 1
            for k, g in slopes.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g**2
                rate = RATE * (scale if k == "a" else 1)
                model[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-9)
    return model


def nearest(query: tuple, block: tuple, k: int) -> Iterator[tuple[int, int, float]]:
    """(query id, id, distance) of the ``k`` nearest rows of a block, for each query.

    Distances from a matrix product choose the candidates; the distances
    returned are computed from the vectors themselves.
    """
    (query_ids, q), (ids, x) = query, block
    rough = (x**2).sum(axis=1) + (q**2).sum(axis=1)[:, None] - 2 * q @ x.T
    own = query_ids[:, None] == ids
    rough[own] = np.inf
    # So many rows hold k different ids, however often rows are repeated.
    enough = k * int(np.unique(ids, return_counts=True)[1].max())
    for i, row in enumerate(rough):
        if len(ids) > enough:
            limit = np.partition(row, enough - 1)[enough - 1]
            rows = np.flatnonzero((row <= limit + 1e-9 * (1 + abs(limit))) & ~own[i])
        else:
            rows = np.flatnonzero(~own[i])
        exact = np.sqrt(((x[rows] - q[i]) ** 2).sum(axis=1))
        for j in vectors.first_distinct(exact, ids[rows], k):
            yield int(query_ids[i]), int(ids[rows[j]]), float(exact[j])


def closest(best: pd.DataFrame, found: list[tuple], k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest of those known and those just found."""
    both = pd.concat([best, pd.DataFrame(found, columns=best.columns)]) if len(best) else pd.DataFrame(found, columns=best.columns)
    return both.drop_duplicates().sort_values(["query_id", "score", "vec_id"]).groupby("query_id").head(k)


def nearest_neighbours(embeddings: DataFrame, queries, k: int, folder: str | None = None) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` nearest found for each query, by Euclidean distance.

    ``queries`` is a boolean column over ``embeddings`` (vec_id, embedding).
    Vectors that are NULL, zero, not finite or of another length than most
    take no part, and neither do rows without an id. Rows that repeat an id
    are never found by that id's query.
    """
    folder = folder or corpus.run_folder(embeddings.sparkSession, "partition-search")
    rows = vectors.of_common_length(embeddings).where(F.exists("embedding", lambda x: x != 0))
    share = min(1.0, SAMPLE_ROWS / max(1, rows.count()))
    slot = F.pmod(F.xxhash64("vec_id", F.lit(11)), F.lit(1 << 20))
    sample = rows.where(slot < int(share * (1 << 20))).orderBy("vec_id").toPandas()
    model = learn(np.stack(sample["embedding"].to_numpy())) if len(sample) else None

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in vectors.gather(batches):
            x, ids = np.stack(batch["embedding"].to_numpy()), batch["vec_id"].to_numpy()
            chance = probabilities(model, x)
            stored = chance.argmax(axis=1)
            order = np.argsort(-chance, axis=1)
            before = np.cumsum(np.take_along_axis(chance, order, axis=1), axis=1) - np.take_along_axis(chance, order, axis=1)
            visited = np.zeros_like(chance, bool)
            np.put_along_axis(visited, order, before < COVERED, axis=1)
            asked = batch["asked"].to_numpy(bool)
            found = []
            for part in range(PARTS):
                for kind, rows in (("rows", stored == part), ("queries", asked & visited[:, part])):
                    if rows.any():
                        found.append({"part": part, "kind": kind} | vectors.pack(ids[rows], x[rows]))
            yield pd.DataFrame(found)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best, held = pd.DataFrame(columns=["query_id", "vec_id", "score"]), []
        for batch in batches:
            for q, qx, ids, x in zip(*(batch[c] for c in ("q_ids", "q_vectors", "ids", "vectors")), strict=True):
                held += nearest(vectors.unpack(q, qx), vectors.unpack(ids, x), k)
                if len(held) > HELD_ROWS:
                    best, held = closest(best, held, k), []
        yield closest(best, held, k)

    asked = F.coalesce(queries, F.lit(False)).alias("asked")
    blocks = corpus.store(
        rows.select("vec_id", "embedding", asked).mapInPandas(route, "part int, kind string, ids binary, vectors binary"), folder, "blocks"
    )
    asking = blocks.where("kind = 'queries'").select("part", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))
    pairs = asking.join(blocks.where("kind = 'rows'").select("part", "ids", "vectors"), "part")
    schema = "query_id long, vec_id long, score double"
    found = corpus.store(vectors.nearest_first(pairs.mapInPandas(compare, schema), k, F.col("score")), folder, "found")

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in vectors.gather(batches):
            block = vectors.pack(batch["vec_id"].to_numpy(), np.stack(batch["embedding"].to_numpy()))
            yield pd.DataFrame([{"q_ids": block["ids"], "q_vectors": block["vectors"]}])

    served = found.where(F.col("rank") == k).select("query_id")
    short = rows.select("vec_id", "embedding", asked).where("asked").join(served, F.col("vec_id") == F.col("query_id"), "left_anti")
    again = short.select("vec_id", "embedding").mapInPandas(ask, "q_ids binary, q_vectors binary")
    whole = again.crossJoin(blocks.where("kind = 'rows'").select("ids", "vectors")).mapInPandas(compare, schema)
    return found.join(served, "query_id", "left_semi").union(vectors.nearest_first(whole, k, F.col("score")))


def nearest_neighbour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector of ``embeddings``."""
    embeddings = corpus.table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, F.col("vec_id") % 100 == 0, 10)
