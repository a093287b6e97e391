"""Groups spelling variants: words that one letter more, less or other turns into a more frequent word.

All frequent words of a corpus are arranged in a trie, not by their letters
but by how often each group of letters occurs in them: the first level holds
the count of the first group, and so on. Two words that are one edit apart
differ by at most one letter too many and one too few, so a depth-first search
that may go one count too high and one too low finds every near word; the
words at the leaves it reaches are compared letter by letter.

The upper levels of the trie deal the words out to tasks, and a word is
looked up in every task that its search can reach. A task holds a bounded part
of the trie and reads the words to look up as a stream, so neither many words
nor many alike ones fill its memory.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm import corpus

MIN_LETTERS = 5
MIN_COUNT = 3
#: A variant's form occurs at least this many times as often.
FORM_TIMES = 2

#: Letters counted together, frequent ones first, as those divide words best. Other letters are spread over the groups.
LETTER_GROUPS = ("e", "t", "a", "o", "i", "n", "s", "r", "h", "l", "d", "cu", "mf", "gpw", "bvy", "jkqxz")
_GROUP_OF = np.arange(0x110000, dtype=np.uint32) % len(LETTER_GROUPS)
for _group, _letters in enumerate(LETTER_GROUPS):
    _GROUP_OF[[ord(letter) for letter in _letters]] = _group

#: Words of the trie that one task holds at once.
BLOCK_WORDS = 50_000
#: Distinct words a task counts before it passes them on.
_COUNTED_AT_ONCE = 200_000
_WORD = re.compile("[a-zÀ-ÿ]{%d,}" % MIN_LETTERS)

Counts = tuple[int, ...]


def letter_counts(words: list[str]) -> np.ndarray:
    """How many letters of each group every word has, one row per word."""
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    size = len(LETTER_GROUPS)
    counts = np.bincount(word * size + _GROUP_OF[letters], minlength=len(words) * size)
    return counts.reshape(len(words), size).astype(np.int32)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced character turns ``a`` into ``b``."""
    short, long = (a, b) if len(a) <= len(b) else (b, a)
    extra, half = len(long) - len(short), len(short) // 2
    if extra > 1 or a == b:
        return False
    # What lies before the edit is the same in both, and so is what lies behind it: one half must agree.
    same_start = short[:half] == long[:half]
    if not same_start and short[half:] != long[half + extra :]:
        return False
    at = half if same_start else 0
    while at < len(short) and short[at] == long[at]:
        at += 1
    return short[at + 1 - extra :] == long[at + 1 :]


class Leaf:
    """Words with equal letter-group counts, hence of one length.

    One edit leaves a word's start or its end alone, if neither reaches the middle, so both are kept as hashes.
    """

    def __init__(self, counts: Counts, length: int) -> None:
        self.counts = counts
        self.reach = (length - 1) // 2
        self.words: list[tuple[str, int, int, int]] = []

    def add(self, word: str, n: int) -> None:
        self.words.append((word, n, hash(word[: self.reach]), hash(word[-self.reach :])))


class LookUps:
    """Words whose near words are sought together, each with a budget of letters too many and too few."""

    def __init__(self, words: list[str], surplus: list[int] | None = None, deficit: list[int] | None = None):
        self.words = words
        self.counts = letter_counts(words)
        self.surplus = np.array([1] * len(words) if surplus is None else surplus, np.int32)
        self.deficit = np.array([1] * len(words) if deficit is None else deficit, np.int32)
        self._edges: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def edges(self, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first and of the last ``reach`` letters of all words that may be near a leaf of this reach."""
        if reach not in self._edges:
            able = [i for i, w in enumerate(self.words) if 2 * reach <= len(w) <= 2 * reach + 3]
            starts, ends = np.zeros((2, len(self.words)), np.int64)
            starts[able] = [hash(self.words[i][:reach]) for i in able]
            ends[able] = [hash(self.words[i][-reach:]) for i in able]
            self._edges[reach] = starts, ends
        return self._edges[reach]


class CountTrie:
    """Words by successive letter-group counts, from group ``start`` on. A branch with one leaf ends early."""

    def __init__(self, words: list[tuple[str, int]], start: int = 0):
        self.start = start
        self.root: dict[int, dict | Leaf] = {}
        for (word, n), counts in zip(words, letter_counts([w for w, _ in words]).tolist(), strict=True):
            self._add(word, n, tuple(counts))

    def _add(self, word: str, n: int, counts: Counts) -> None:
        node, level = self.root, self.start
        while True:
            child = node.get(counts[level])
            if child is None:
                child = node[counts[level]] = Leaf(counts, len(word))
            if isinstance(child, Leaf):
                if child.counts == counts:
                    child.add(word, n)
                    return
                child = node[counts[level]] = {child.counts[level + 1]: child}
            node, level = child, level + 1

    def _within_budget(self, sought: LookUps) -> Iterator[tuple[Leaf, np.ndarray]]:
        """Each leaf with the look-ups that can afford its counts.

        The search goes depth first through the trie once, and takes along all look-ups that still
        have budget for the branch.
        """
        stack = [(self.root, self.start, np.arange(len(sought.words)), sought.surplus, sought.deficit)]
        while stack:
            node, level, who, surplus, deficit = stack.pop()
            counts = sought.counts[who, level]
            for count, child in node.items():
                extra = count - counts
                go = np.flatnonzero((extra <= surplus) & (-extra <= deficit))
                if not len(go):
                    continue
                extra, still = extra[go], who[go]
                more, less = surplus[go] - np.maximum(extra, 0), deficit[go] + np.minimum(extra, 0)
                if isinstance(child, dict):
                    stack.append((child, level + 1, still, more, less))
                    continue
                rest = np.array(child.counts[level + 1 :], np.int32) - sought.counts[still, level + 1 :]
                above = np.maximum(rest, 0).sum(axis=1)
                still = still[(above <= more) & (above - rest.sum(axis=1) <= less)]
                if len(still):
                    yield child, still

    def near(self, sought: LookUps) -> Iterator[tuple[int, str, int]]:
        """(position of the word sought, near word, its count) for all words one edit apart."""
        for leaf, who in self._within_budget(sought):
            starts, ends = sought.edges(leaf.reach)
            starts, ends = starts[who], ends[who]
            for word, n, start, end in leaf.words:
                for i in who[(starts == start) | (ends == end)].tolist():
                    if one_edit_apart(sought.words[i], word):
                        yield i, word, n


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def passed_on() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        counts.clear()
        return batch

    for batch in batches:
        for text in batch.column(0):
            # As bytes, only A-Z are lower-cased.
            counts.update(_WORD.findall(text.as_py().encode("utf-8", "replace").lower().decode("utf-8")))
            if len(counts) > _COUNTED_AT_ONCE:
                yield passed_on()
    yield passed_on()


def frequent_words(documents: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): runs of at least ``MIN_LETTERS`` Latin letters in ``text``, A-Z lower-cased, that occur often enough."""
    texts = documents.select("text").where("text IS NOT NULL")
    counted = texts.mapInArrow(_count_words, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _routes(counts: Counts) -> list[tuple[Counts, int, int]]:
    """Counts of the upper levels that a search can pass through, with the surplus and deficit it has left."""
    found = [(counts, 1, 1)]
    for i in range(len(counts)):
        more = (*counts[:i], counts[i] + 1, *counts[i + 1 :])
        found.append((more, 0, 1))
        if counts[i]:
            less = (*counts[:i], counts[i] - 1, *counts[i + 1 :])
            found.append((less, 1, 0))
            found += [((*less[:j], less[j] + 1, *less[j + 1 :]), 0, 0) for j in range(len(counts)) if j != i]
    return found


def _dealt(words: DataFrame, levels: int) -> DataFrame:
    """Each word with the part of the trie it lies in, and the parts where its near words may lie."""
    name = lambda counts: ".".join(map(str, counts))
    struct = pa.struct([("part", pa.string()), ("surplus", pa.int32()), ("deficit", pa.int32())])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            upper = [tuple(counts) for counts in letter_counts(batch.column(0).to_pylist())[:, :levels].tolist()]
            routes = [[{"part": name(p), "surplus": s, "deficit": d} for p, s, d in _routes(counts)] for counts in upper]
            columns = [batch.column(0), batch.column(1), pa.array(map(name, upper), pa.string()), pa.array(routes, pa.list_(struct))]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n", "part", "routes"])

    return words.select("word", "n").mapInArrow(
        deal, "word string, n long, part string, routes array<struct<part: string, surplus: int, deficit: int>>"
    )


_FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form_n", pa.int64()), ("form", pa.string())])


def _looked_up(trie: CountTrie, rows: list[tuple[str, int, int]]) -> pa.RecordBatch:
    """How many near words of (word, surplus, deficit) the trie has, and the most frequent one."""
    words, surplus, deficit = map(list, zip(*rows, strict=True))
    near: Counter[int] = Counter()
    best: dict[int, tuple[int, str]] = {}
    for i, other, n in trie.near(LookUps(words, surplus, deficit)):
        near[i] += 1
        best[i] = min((-n, other), best.get(i, (0, "")))
    columns = [words[i] for i in near], list(near.values()), [-best[i][0] for i in near], [best[i][1] for i in near]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _FOUND.types, strict=True)], schema=_FOUND)


def _look_up(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by part and block, words of the trie before those to look up."""
    here, held, trie, waiting = None, [], None, []
    for batch in batches:
        for part, block, looked_up, word, n, surplus, deficit in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if waiting and ((part, block) != here or len(waiting) == BLOCK_WORDS):
                trie = trie or CountTrie(held, levels)
                yield _looked_up(trie, waiting)
                waiting = []
            if (part, block) != here:
                here, held, trie = (part, block), [], None
            if looked_up:
                waiting.append((word, surplus, deficit))
            else:
                held.append((word, n))
    if waiting:
        yield _looked_up(trie or CountTrie(held, levels), waiting)


def near_words(words: DataFrame, folder: str, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(word, n_near, form_n, form) for the words (word, n) that have near words: how many, and the most frequent one.

    Of equally frequent near words the first in code-point order is taken.
    """
    # A level divides the words about threefold.
    levels = min(len(LETTER_GROUPS) - 1, max(2, ceil(log(max(1, words.count()) / block_words, 3))))
    dealt = corpus.store(_dealt(words, levels), folder, "dealt")
    sizes = dealt.groupBy("part").agg(F.ceil(F.count("*") / block_words).cast("int").alias("blocks"))
    held = dealt.join(sizes, "part").select(
        "part", F.pmod(F.xxhash64("word"), "blocks").cast("int").alias("block"), F.lit(False).alias("looked_up"), "word", "n",
        F.lit(0).alias("surplus"), F.lit(0).alias("deficit"),
    )
    sought = (
        dealt.select("word", "n", F.inline("routes"))
        .join(sizes, "part")
        .select(
            "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("looked_up"), "word", "n",
            "surplus", "deficit",
        )
    )
    found = (
        held.union(sought)
        .repartition("part", "block")
        .sortWithinPartitions("part", "block", "looked_up")
        .mapInArrow(lambda batches: _look_up(batches, levels), "word string, n_near long, form_n long, form string")
    )
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", (-F.col("best.rank")).alias("form_n"), "best.form"
    )


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """(word, root): where the forms of (word, form) lead in the end.

    Each step doubles how far every word has been followed. Forms get more
    frequent at every step, so there are no circles.
    """
    links = corpus.store(forms.select("word", F.col("form").alias("root")), folder, "roots-0")
    step = 0
    while True:
        step += 1
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = corpus.store(
            links.join(further, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            ),
            folder,
            f"roots-{step}",
        )
        if links.where("moved").isEmpty():
            return links.select("word", "root")


def spelling_variants(documents: DataFrame, folder: str | None = None, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every frequent word of ``documents`` (text).

    ``n`` counts the word, ``n_near`` the frequent words one edit away. ``form`` is
    the most frequent of these if it occurs at least ``FORM_TIMES`` as often
    as the word, with its count in ``form_n``, else NULL. ``root`` is where
    following the forms ends, the word itself if it has none. NULL and empty
    texts have no words, repeated rows count each time, other columns are ignored.
    """
    folder = folder or corpus.run_folder(documents.sparkSession, "spelling-variants")
    words = corpus.store(frequent_words(documents), folder, "words")
    near = near_words(words, folder, block_words)
    is_form = F.col("form_n") >= FORM_TIMES * F.col("n")
    grouped = corpus.store(
        words.join(near, "word", "left").select(
            "word",
            F.when(is_form, F.col("form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("form_n")).alias("form_n"),
        ),
        folder,
        "forms",
    )
    roots = _roots(grouped.where("form IS NOT NULL"), folder)
    return grouped.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
