"""Text quality by a factorisation machine over hashed words and structure statistics.

A document is a sparse vector: its distinct words hashed into buckets, and a
few statistics of its structure cut into steps. The machine adds to a linear
score the interactions of every pair of features, each pair weighted by the
inner product of two short learned vectors. With the identity
``2 * sum_{i<j} <v_i, v_j> = |sum_i v_i|^2 - sum_i |v_i|^2`` scoring takes
time linear in the number of features.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import corpus

THRESHOLD = 0.3
#: Labels of documents whose crc32 has this remainder are held out.
FOLDS, HELD_OUT = 5, 0
#: Buckets of hashed words, steps of each statistic, length of the interaction vectors.
WORD_BUCKETS, STEPS, FACTORS = 1 << 14, 12, 8
EPOCHS, BATCH, RATE, RIDGE = 6, 64, 0.02, 1e-4
#: Characters that are compressed together.
PIECE_CHARS = 4000

_UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]")
_SIGN = re.compile(r"[^\w\s.,;:'\"()-]")
_DIGIT = re.compile(r"\d")


def compressed_share(text: str) -> float:
    """Compressed size of a text by its size, in pieces of equal length so that long and short texts compare."""
    pieces = [text[at : at + PIECE_CHARS].encode("utf-8", "replace") for at in range(0, max(1, len(text)), PIECE_CHARS)]
    return sum(len(zlib.compress(x, 1)) for x in pieces) / max(1, sum(map(len, pieces)))


def statistics(text: str, words: list[str], distinct: int) -> list[float]:
    """Structure of a text as numbers between 0 and 1."""
    length, count = max(1, len(text)), max(1, len(words))
    lines = text.split("\n")
    return [
        min(1.0, np.log2(count) / 16),
        distinct / count,
        min(1.0, length / count / 16),
        len(_UPPER.findall(text)) / length,
        min(1.0, 4 * len(_SIGN.findall(text)) / length),
        min(1.0, 4 * len(_DIGIT.findall(text)) / length),
        len(set(lines)) / len(lines),
        min(1.0, len(lines) / count),
        min(1.0, 4 * sum(map(str.__eq__, words, words[1:])) / count),
        min(1.0, compressed_share(text)),
    ]


N_FEATURES = WORD_BUCKETS + 10 * (STEPS + 1)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a text's features; words share a total length of 1."""
    text = text or ""
    words = text.lower().split()
    distinct = set(words)
    hashed = np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) for w in distinct), np.int64, len(distinct)) % WORD_BUCKETS
    steps = (np.clip(statistics(text, words, len(distinct)), 0, 1) * STEPS).astype(np.int64)
    index = np.concatenate([hashed, WORD_BUCKETS + np.arange(len(steps)) * (STEPS + 1) + steps])
    value = np.concatenate([np.full(len(hashed), 1 / np.sqrt(max(1, len(hashed)))), np.ones(len(steps))])
    return index, value


def raw_score(model: dict, index: np.ndarray, value: np.ndarray) -> float:
    """The machine's score before the logistic function, in one pass over the features."""
    vectors = model["vectors"][index] * value[:, None]
    pairs = (vectors.sum(axis=0) ** 2).sum() - (vectors**2).sum()
    return float(model["bias"] + model["weights"][index] @ value + pairs / 2)


def learn(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 7) -> dict:
    """Fits the machine by Adagrad on mini-batches of the logistic loss."""
    draw = np.random.default_rng(seed)
    weights, vectors = np.zeros(N_FEATURES), draw.normal(0, 0.02, (N_FEATURES, FACTORS))
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    past_w, past_v = np.full(N_FEATURES, 1e-2), np.full((N_FEATURES, FACTORS), 1e-2)
    for _ in range(EPOCHS):
        order = draw.permutation(len(rows))
        for at in range(0, len(order), BATCH):
            part = order[at : at + BATCH]
            sizes = [len(rows[i][0]) for i in part]
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            index = np.concatenate([rows[i][0] for i in part])
            value = np.concatenate([rows[i][1] for i in part])
            scaled = vectors[index] * value[:, None]
            sums = np.add.reduceat(scaled, starts)
            squares = np.add.reduceat((scaled**2).sum(axis=1), starts)
            score = bias + np.add.reduceat(weights[index] * value, starts) + ((sums**2).sum(axis=1) - squares) / 2
            error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[part]
            each = np.repeat(error, sizes) * value
            slope_v = each[:, None] * (np.repeat(sums, sizes, axis=0) - scaled)
            bias -= RATE * error.mean()
            used, place = np.unique(index, return_inverse=True)
            grad_w = np.bincount(place, each, len(used)) + RIDGE * weights[used]
            grad_v = np.column_stack([np.bincount(place, slope_v[:, k], len(used)) for k in range(FACTORS)])
            grad_v += RIDGE * vectors[used]
            past_w[used] += grad_w**2
            past_v[used] += grad_v**2
            weights[used] -= 5 * RATE * grad_w / np.sqrt(past_w[used])
            vectors[used] -= RATE * grad_v / np.sqrt(past_v[used])
    return {"bias": bias, "weights": weights, "vectors": vectors}


def _fit(rows: pd.DataFrame) -> pd.DataFrame:
    model = learn([features(x) for x in rows["text"]], rows["label"].to_numpy(float))
    return pd.DataFrame(
        {
            "bias": [model["bias"]],
            "weights": [model["weights"].astype(np.float32).tobytes()],
            "vectors": [model["vectors"].astype(np.float32).tobytes()],
        }
    )


def train(documents: DataFrame, labels: DataFrame, rows: int = corpus.TRAINING_ROWS) -> dict:
    """The model, learned from at most about ``rows`` labelled documents.

    Its size is fixed by the number of buckets. Without any usable label
    every document scores 0.5.
    """
    sample = corpus.labelled_sample(documents, labels, "quality", corpus.fold(FOLDS) != HELD_OUT, rows)
    found = sample.groupBy().applyInPandas(_fit, "bias double, weights binary, vectors binary").first()
    if found is None:
        return {"bias": 0.0, "weights": np.zeros(N_FEATURES), "vectors": np.zeros((N_FEATURES, FACTORS))}
    return {
        "bias": found["bias"],
        "weights": np.frombuffer(found["weights"], np.float32),
        "vectors": np.frombuffer(found["vectors"], np.float32).reshape(N_FEATURES, FACTORS),
    }


def scorer(model: dict) -> Callable[[str], Column]:
    """A function on a text column that gives the probability of good quality; NULL texts count as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        raw = np.array([raw_score(model, *features(x)) for x in texts], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(raw, -30, 30))))

    return score


def quality_scores(documents: DataFrame, model: dict) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``documents``."""
    return documents.select(F.col("doc_id").cast("long"), scorer(model)("text").alias("score")).select(
        "doc_id",
        F.coalesce(corpus.fold(FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def drop_poor(documents: DataFrame, model: dict) -> DataFrame:
    """The rows of ``documents`` of good quality, with all their columns."""
    return documents.where(scorer(model)("text") >= THRESHOLD)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the whole ``documents`` table, learned from ``labels``."""
    documents = corpus.table(spark, data_dir, "documents")
    return quality_scores(documents, train(documents, corpus.table(spark, data_dir, "labels")))
