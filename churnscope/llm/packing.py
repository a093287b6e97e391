"""Documents packed into training sequences of several lengths.

Context sizes form tiers. Whole windows of the longest size are cut off long
documents; what remains of a document goes to the tier of the smallest
context that holds it. Tiers are packed from the longest to the shortest: the
longest piece that fits goes first, pieces of shorter tiers fill the gaps, and
the last gap of a window takes the beginning of a piece whose rest stays in
line. So every sequence but a task's last is full and needs no padding.
Sequences of all tiers are then dealt to step groups with an equal number of
tokens each.

Each task packs its own part of the table: there is no shuffle, and a task
that is run again packs the same sequences.
"""

from __future__ import annotations

import gc
import heapq
import os
from bisect import bisect_right, insort
from collections.abc import Callable, Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnscope.llm import corpus

#: Context sizes, the shortest first.
CONTEXTS = (512, 1024, 2048)
#: Id that ends every document.
END_ID = 1
#: Tokens that a task gathers before it packs them, and tokens of one step group.
POOL_TOKENS, STEP_TOKENS = 2_000_000, 32 * 2048
#: What tokens at the end of a word end with, and words that are encoded together.
WORD_END, JOINED_WORDS = "</w>", 500
#: Words whose ids a worker remembers, twice: the latest ones and those before.
CACHED_WORDS = 300_000

_PLACE = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, context int, step_group long"
_TYPES = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}


class WordEncoder:
    """Token ids of texts, for tokenizers that lower-case and whose tokens never span white space.

    A text's ids are those of its words one after the other, so each word is
    only encoded when it is first met. A full stop or comma after a letter is
    a token of its own.
    """

    def __init__(self, path: str) -> None:
        # A task has one core; the tokenizer's own threads would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.marks = {x: self._ids([x])[0] for x in ".,"}

    def _ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word.

        Words of letters only are encoded many at a time, which is quicker. Each must then have exactly one token that ends
        a word; where the numbers differ, the words are encoded one by one like all others.
        """
        found: dict[str, bytes] = {}
        plain = [word for word in words if word.isalpha()]
        groups = [plain[at : at + JOINED_WORDS] for at in range(0, len(plain), JOINED_WORDS)]
        for group, ids in zip(groups, self._encoded([" ".join(group) for group in groups]), strict=True):
            ends = (np.flatnonzero(self.ends_word[ids]) + 1) * ids.itemsize
            if len(ends) == len(group):
                whole = ids.tobytes()
                found.update((word, whole[start:end]) for word, (start, end) in zip(group, pairwise([0, *ends.tolist()]), strict=True))
        others = [word for word in words if word not in found]
        found.update((word, ids.tobytes()) for word, ids in zip(others, self._encoded(others), strict=True))
        return [found[word] for word in words]

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Adds new words to ``known``, from the older half of what was known where possible."""
        known, older = self.known, self.older
        stems = {w: w[:-1] if w[-1:] in self.marks and w[-2:-1].isalpha() else w for w in words}
        known.update((stem, older[stem]) for stem in older.keys() & stems.values())
        new = list(set(stems.values()).difference(known))
        known.update(zip(new, self._ids(new), strict=True))
        for word, stem in stems.items():
            if stem is not word:
                known[word] = known[stem] + self.marks[word[-1]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        # Nothing here refers to itself, and looking for such garbage would go through all known words time and again.
        collects = gc.isenabled()
        gc.disable()
        try:
            return self._encode(texts)
        finally:
            if collects:
                gc.enable()

    def _encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > CACHED_WORDS:
            self.known, self.older = {}, self.known
        split = [_lower(x).replace("\n", " ").split(" ") for x in texts]
        found = [list(map(self.known.get, words)) for words in split]
        unknown = [(i, at) for i, ids in enumerate(found) if None in ids for at, x in enumerate(ids) if x is None]
        self._learn({split[i][at] for i, at in unknown})
        for i, at in unknown:
            found[i][at] = self.known[split[i][at]]
        return [b"".join(ids) for ids in found]


def _lower(text: str) -> str:
    """Lower-cases texts of Latin letters, where the tokenizer does just the same; others stay."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text
    return text.lower()


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, kept from task to task."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def pack(lengths: list[int], contexts: tuple[int, ...] = CONTEXTS) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Sequences as (context, [(document, start, length)]) that hold every token once.

    The last sequence may be shorter than its context; all others are full.
    """
    longest = contexts[-1]
    sequences = [(longest, [(i, s, longest)]) for i, n in enumerate(lengths) for s in range(0, n - longest + 1, longest)]
    waiting = sorted((n % longest, i, n - n % longest) for i, n in enumerate(lengths) if n % longest)
    for tier in reversed(range(len(contexts))):
        context, below = contexts[tier], contexts[tier - 1] if tier else 0
        while waiting and waiting[-1][0] > below:
            room, parts = context, []
            while room and waiting:
                at = bisect_right(waiting, (room, len(lengths), 0)) - 1
                if at >= 0:
                    size, document, start = waiting.pop(at)
                else:
                    whole, document, start = waiting.pop(0)
                    size = room
                    insort(waiting, (whole - room, document, start + room))
                parts.append((document, start, size))
                room -= size
            sequences.append((context, parts))
    return sequences


def step_groups(sizes: list[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A group for each sequence, such that groups hold nearly equal numbers of tokens."""
    groups = [(0, g) for g in range(max(1, round(sum(sizes) / step_tokens)))]
    found = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        tokens, group = heapq.heappop(groups)
        found[i] = group
        heapq.heappush(groups, (tokens + sizes[i], group))
    return found


def _pack(documents: DataFrame, tokenizer_path: str, described: str, describe: Callable[[bytes], tuple]) -> DataFrame:
    """The places of all pieces, with the columns ``described`` that ``describe`` makes of their ids."""
    schema = f"{_PLACE}, {described}"
    names, types = zip(*(column.split() for column in schema.split(", ")), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        encode, end = encoder(tokenizer_path).encode, END_ID.to_bytes(4, "little")
        ids: list[int | None] = []
        tokens: list[bytes] = []
        gathered = sequence = group = 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence, group
            sequences = pack([len(t) // 4 for t in tokens])
            groups = step_groups([sum(p[2] for p in parts) for _, parts in sequences])
            rows = []
            for (context, parts), step in zip(sequences, groups, strict=True):
                offset = 0
                for document, start, size in parts:
                    whole = tokens[document]
                    place = (ids[document], start, len(whole) // 4, first + sequence, offset, context, first + group + step)
                    rows.append(place + describe(whole[4 * start : 4 * (start + size)]))
                    offset += size
                sequence += 1
            group += max(groups, default=-1) + 1
            values = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(v, _TYPES[t]) for v, t in zip(values, types, strict=True)], names)

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                tokens += [x + end for x in encode([x or "" for x in part.column(1).to_pylist()])]
                ids += part.column(0).to_pylist()
                gathered += sum(map(len, tokens[-part.num_rows :])) // 4
                if gathered >= POOL_TOKENS:
                    yield packed()
                    ids, tokens, gathered = [], [], 0
        if tokens:
            yield packed()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def pack_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per piece of a document: its ids and its place in a sequence.

    ``ids`` are little-endian unsigned 32-bit integers. A NULL or empty text
    is only its end id; repeated rows and rows without an id are packed like
    any other. ``sequence_id`` and ``step_group`` are unique over the table.
    """
    return _pack(documents, tokenizer_path, "ids binary", lambda ids: (ids,))


def piece_digests(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """The pieces of :func:`pack_documents` with their length and a checksum in place of the ids themselves."""
    digests = "length long, ids_crc32 long"
    return _pack(documents, tokenizer_path, digests, lambda ids: (len(ids) // 4, crc32(ids)))


def default_tokenizer() -> str:
    """The word-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of ``documents`` packed into sequences, with a checksum per piece."""
    return piece_digests(corpus.table(spark, data_dir, "documents"), default_tokenizer())
