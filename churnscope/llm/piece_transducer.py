"""Encoding and decoding with a piece vocabulary, as a weighted transducer.

Three machines are compiled from a SentencePiece model and composed with each
input: the normaliser, which writes white space as a visible mark; the pieces,
with an arc for every piece that matches at a position; and the byte fallback,
with arcs for the bytes of characters that no piece holds. The encoding is the
path of least weight in the tropical semiring (weights add along a path, the
smallest path wins).

In a unigram model a piece weighs minus its log-probability. A merge model
(BPE) has no such weights, but its encoding is the only path on which the
merges would leave every boundary between two neighbouring pieces alone; so
states remember the last piece, and an arc weighs nothing if its boundary
stands and infinity if a merge would cross it.

Pieces never span white space, so words are encoded once and remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from math import inf

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from churnscope.llm import corpus

SPACE = "▁"
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
#: Weight of a character that no piece holds, in a unigram model.
UNKNOWN_WEIGHT = 100.0
#: Words and boundaries that a worker remembers.
CACHED_WORDS, CACHED_BOUNDARIES = 500_000, 1_000_000


class Transducer:
    """The composed machine of one model file."""

    def __init__(self, path: str, merges: bool = True) -> None:
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.merges = merges
        self.text = [model.id_to_piece(i) for i in range(size)]
        self.score = [model.get_score(i) for i in range(size)]
        self.byte_ids = {i: int(self.text[i][3:-1], 16) for i in range(size) if model.is_byte(i)}
        self.byte_ids_of = {byte: i.to_bytes(4, "little") for i, byte in self.byte_ids.items()}
        special = lambda i: model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        self.pieces = {self.text[i]: i for i in range(size) if not special(i)}
        self.spelled = [x.encode() for x in self.text]
        for i, byte in self.byte_ids.items():
            self.spelled[i] = bytes([byte])
        self.ids = {piece: i.to_bytes(4, "little") for piece, i in self.pieces.items()}
        self.longest = max(map(len, self.pieces))
        self.words: dict[str, bytes] = {}
        self.boundaries: dict[tuple[str, str], bool] = {}

    def normalise(self, text: str) -> str:
        """The text as the pieces see it: a mark before it and in place of every space."""
        return SPACE + text.replace(" ", SPACE) if text else ""

    def merged(self, text: str) -> list[str]:
        """Symbols left after joining, again and again, the neighbours that form the best piece."""
        symbols = list(text)
        while True:
            best, at = -inf, -1
            for i in range(len(symbols) - 1):
                piece = self.pieces.get(symbols[i] + symbols[i + 1])
                if piece is not None and self.score[piece] > best:
                    best, at = self.score[piece], i
            if at < 0:
                return symbols
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]

    def stands(self, left: str, right: str) -> bool:
        """Whether merging leaves the boundary between two pieces alone."""
        if len(self.boundaries) > CACHED_BOUNDARIES:
            self.boundaries.clear()
        found = self.merged(left + right) == ([left, right] if left else [right])
        self.boundaries[left, right] = found
        return found

    def shortest_path(self, word: str) -> list[str]:
        """Pieces and single characters of the path of least weight through a word.

        Of a merge model's paths to a position exactly one has finite weight,
        so a state is a position with its last piece.
        """
        last, weight = [""] * (len(word) + 1), [0.0] + [inf] * len(word)
        pieces, boundaries = self.pieces, self.boundaries
        for stop in range(1, len(word) + 1):
            for start in range(stop - 1, max(0, stop - self.longest) - 1, -1):
                piece = word[start:stop]
                if piece not in pieces and stop - start > 1:
                    continue
                if self.merges:
                    stands = boundaries.get((last[start], piece))
                    if self.stands(last[start], piece) if stands is None else stands:
                        last[stop], weight[stop] = piece, 0.0
                        break
                else:
                    cost = weight[start] + (-self.score[pieces[piece]] if piece in pieces else UNKNOWN_WEIGHT)
                    if cost < weight[stop]:
                        last[stop], weight[stop] = piece, cost
        path, at = [], len(word)
        while at:
            path.append(last[at])
            at -= len(last[at])
        return path[::-1]

    def encode_word(self, word: str) -> bytes:
        """Little-endian 32-bit ids of a normalised word.

        A word with one full stop or comma behind it shares the path of the
        word without it, where the boundary between them stands.
        """
        if self.merges and word[-1] in ".," and len(word) > 2 and word[-2] not in ".,":
            before = self.words.get(word[:-1])
            if before is None:
                before = self.words[word[:-1]] = self.encode_word(word[:-1])
            last = int.from_bytes(before[-4:], "little")
            if last not in self.byte_ids and self.stands(self.text[last], word[-1]):
                return before + self.ids[word[-1]]
        found = []
        for piece in self.shortest_path(word):
            number = self.ids.get(piece)
            found += [number] if number is not None else [self.byte_ids_of[b] for b in piece.encode("utf-8", "replace")]
        return b"".join(found)

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text."""
        words = _WORD.findall(self.normalise(text or ""))
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        for word in set(words):
            if word not in self.words:
                self.words[word] = self.encode_word(word)
        return b"".join(map(self.words.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        """The text that was encoded."""
        found = b"".join(map(self.spelled.__getitem__, np.frombuffer(ids, "<i4").tolist()))
        return found.decode("utf-8", "replace").replace(SPACE, " ")[1:]


_machines: dict[str, Transducer] = {}


def machine(path: str) -> Transducer:
    """The worker's transducer for a model file, kept from task to task."""
    if path not in _machines:
        _machines[path] = Transducer(path)
    return _machines[path]


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, n_pieces, ids, round_trip) for every row of ``documents`` (doc_id, text).

    ``ids`` are little-endian 32-bit integers; ``round_trip`` says whether
    decoding them gives the text again, which fails only for texts that hold
    the space mark itself. A NULL or empty text has no pieces.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = machine(model_path)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                ids = [found.encode(x) for x in part["text"]]
                same = [found.decode(i) == (x or "") for i, x in zip(ids, part["text"], strict=True)]
                yield pd.DataFrame({"doc_id": part["doc_id"], "n_pieces": [len(i) // 4 for i in ids], "ids": ids, "round_trip": same})

    # Ids travel as text: beside NULLs, pandas would hold them as floating-point numbers.
    found = documents.select(F.col("doc_id").cast("long").cast("string"), "text").mapInPandas(
        run, "doc_id string, n_pieces long, ids binary, round_trip boolean"
    )
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every text of ``documents``, each decoded again."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(corpus.table(spark, data_dir, "documents"), path)
