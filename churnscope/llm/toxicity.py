"""Toxic documents by a weighted lexicon matched with an Aho-Corasick automaton.

Texts are folded first: letters of other scripts that look Latin, accents and
digits or signs used as letters become plain lower-case letters. Lexicon
entries are whole words or beginnings of words with a weight, learned from
labelled documents as the log-odds of occurring in a toxic one; exception
phrases (an entry and a neighbouring word that mostly occur in clean
documents) take the weight back. The sum of the weights is divided by the
length of the text and turned into a probability.
"""

from __future__ import annotations

import heapq
import math
import re
import unicodedata
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import corpus

THRESHOLD = 0.7
#: Labels of documents whose crc32 has this remainder are held out.
FOLDS, HELD_OUT = 3, 1
#: A lexicon entry occurs in so many toxic training documents at least, and
#: its log-odds reach this weight.
LEAST_DOCUMENTS, LEAST_WEIGHT = 8, 2.0
#: Lengths of the word beginnings that can become entries.
PREFIXES = range(4, 8)
#: Words added to every text's length, so that one entry in a very short text isn't everything.
EXTRA_WORDS = 10

#: Letters of other scripts, digits and signs, each above the Latin letter it looks like.
_LOOKALIKES = (
    "авгеікмнорстухѕјԁɡαβεικνορτυχ0134578@$",
    "abreikmhopctyxsjdgabeiknoptuxoieastbas",
)
#: Letters with accents, each above its plain letter.
_ACCENTS = ("àáâãäåçèéêëìíîïñòóôõöùúûüýÿß", "aaaaaaceeeeiiiinooooouuuuyys")
_NUMBER = re.compile(r"(?<!\w)\d[\d.,:/-]*(?!\w)")


def _folding() -> dict[int, str | None]:
    """The translation of lower-case text: combining marks go, all else but letters ends a word."""
    found: dict[int, str | None] = {}
    for code in range(0x3100):
        if not chr(code).isalpha():
            found[code] = None if unicodedata.combining(chr(code)) else " "
    return found | str.maketrans(*_LOOKALIKES) | str.maketrans(*_ACCENTS)


_FOLDING = _folding()


def fold(text: str | None) -> str:
    """Lower-case words of plain letters, with one space before, between and after them."""
    words = _NUMBER.sub(" ", (text or "").lower()).translate(_FOLDING).split()
    return f" {' '.join(words)} " if words else " "


def _entry_counts(words: Counter) -> Counter:
    """How often words that an entry matches occur, once per document and word."""
    found: Counter = Counter()
    for word, n in words.items():
        found[f" {word} "] += n
        for size in PREFIXES:
            if len(word) > size:
                found[f" {word[:size]}"] += n
    return found


def _without_copies(texts: list[str], labels: list[int]) -> tuple[list[str], list[int]]:
    """Drops texts that share their few lowest-hashed words with an earlier one.

    The rare words of a text with many copies would otherwise look like signs
    of its label.
    """
    seen = set()
    kept = []
    for i, text in enumerate(texts):
        key = tuple(heapq.nsmallest(4, (zlib.crc32(w.encode()) for w in set(text.split()))))
        if key not in seen:
            seen.add(key)
            kept.append(i)
    return [texts[i] for i in kept], [labels[i] for i in kept]


def _log_odds(toxic: int, clean: int, n_toxic: int, n_clean: int) -> float:
    return math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (n_clean + 1))


def learn_lexicon(texts: list[str], labels: list[int]) -> dict[str, float]:
    """Weights of entries, and negative weights of exception phrases, from folded texts."""
    words = {0: Counter(), 1: Counter()}
    for text, label in zip(texts, labels, strict=True):
        words[label].update(set(text.split()))
    n_toxic = sum(labels)
    in_toxic, in_clean = _entry_counts(words[1]), _entry_counts(words[0])
    weights = {
        e: _log_odds(n, in_clean[e], n_toxic, len(labels) - n_toxic) for e, n in in_toxic.items() if n >= LEAST_DOCUMENTS
    }
    lexicon: dict[str, float] = {}
    for entry in sorted((e for e, w in weights.items() if w >= LEAST_WEIGHT), key=lambda e: (len(e), e)):
        if not any(entry[:n] in lexicon for n in range(2, len(entry))):
            lexicon[entry] = weights[entry]
    return lexicon | _exceptions(texts, labels, lexicon)


def _exceptions(texts: list[str], labels: list[int], lexicon: dict[str, float]) -> dict[str, float]:
    """Phrases of an entry and the next word that occur in clean documents only."""
    match = automaton(lexicon)
    seen = {0: Counter(), 1: Counter()}
    for text, label in zip(texts, labels, strict=True):
        phrases = set()
        for end, (entry, _) in match.iter(text) if lexicon else ():
            start = end - len(entry) + 1
            stop = text.find(" ", text.find(" ", start + 1) + 1)
            if stop > 0:
                phrases.add((text[start : stop + 1], entry))
        seen[label].update(phrases)
    return {p: -lexicon[e] for (p, e), n in seen[0].items() if n >= LEAST_DOCUMENTS and not seen[1][p, e]}


def automaton(lexicon: dict[str, float]) -> ahocorasick.Automaton:
    """The automaton that finds every entry and exception of a lexicon."""
    found = ahocorasick.Automaton()
    for entry, weight in lexicon.items():
        found.add_word(entry, (entry, weight))
    found.make_automaton()
    return found


def density(match: ahocorasick.Automaton, text: str) -> float:
    """Sum of the weights found in a folded text, per hundred words."""
    if not len(match):
        return 0.0
    total = sum(weight for _, (_, weight) in match.iter(text))
    return 100 * max(0.0, total) / (text.count(" ") + EXTRA_WORDS)


def fit(rows: pd.DataFrame) -> pd.DataFrame:
    """One row: the lexicon's entries and weights, and the probability's slope and offset.

    The slope and offset are fitted on documents that the lexicon used for
    them was not learned from.
    """
    texts, labels = _without_copies([fold(x) for x in rows["text"]], rows["label"].tolist())
    halves = [learn_lexicon(texts[i::2], labels[i::2]) for i in (0, 1)]
    x = np.zeros(len(texts))
    for i, lexicon in enumerate(halves):
        match = automaton(lexicon)
        x[1 - i :: 2] = [density(match, t) for t in texts[1 - i :: 2]]
    slope, offset = _logistic(np.log1p(x), np.array(labels, float))
    lexicon = learn_lexicon(texts, labels)
    return pd.DataFrame({"entries": [list(lexicon)], "weights": [list(lexicon.values())], "slope": [slope], "offset": [offset]})


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 50, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope and offset of a logistic regression on one variable, by Newton's method."""
    z, beta = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ beta, -30, 30)))
        hessian = (z * (p * (1 - p))[:, None]).T @ z + ridge * np.eye(2)
        beta += np.clip(np.linalg.solve(hessian, z.T @ (y - p) - ridge * beta), -2, 2)
    return float(beta[0]), float(beta[1])


def train(documents: DataFrame, labels: DataFrame, rows: int = corpus.TRAINING_ROWS) -> dict:
    """The model as plain values, learned from at most about ``rows`` labelled documents.

    Without any usable label the lexicon is empty and every document scores 0.5.
    """
    sample = corpus.labelled_sample(documents, labels, "toxic", corpus.fold(FOLDS) != HELD_OUT, rows)
    found = sample.groupBy().applyInPandas(
        fit, "entries array<string>, weights array<double>, slope double, offset double"
    ).first()
    if found is None:
        return {"lexicon": {}, "slope": 0.0, "offset": 0.0}
    return {
        "lexicon": dict(zip(found["entries"], found["weights"], strict=True)),
        "slope": found["slope"],
        "offset": found["offset"],
    }


def scorer(model: dict) -> Callable[[str], Column]:
    """A function on a text column that gives the probability of being toxic; NULL texts count as empty."""
    lexicon, slope, offset = model["lexicon"], model["slope"], model["offset"]

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        match = automaton(lexicon)
        for texts in batches:
            x = np.log1p(np.array([density(match, fold(t)) for t in texts], float))
            yield pd.Series(1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30))))

    return score


def toxicity_scores(documents: DataFrame, model: dict) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``documents``."""
    return documents.select(F.col("doc_id").cast("long"), scorer(model)("text").alias("score")).select(
        "doc_id",
        F.coalesce(corpus.fold(FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def drop_toxic(documents: DataFrame, model: dict) -> DataFrame:
    """The rows of ``documents`` that aren't toxic, with all their columns."""
    return documents.where(scorer(model)("text") < THRESHOLD)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from ``labels``."""
    documents = corpus.table(spark, data_dir, "documents")
    return toxicity_scores(documents, train(documents, corpus.table(spark, data_dir, "labels")))
