"""Finds passages of benchmark items in documents, by Wu-Manber search over words.

A test string is a window of consecutive words of an item. Wu-Manber search
looks at the last few words of the place where a window could end: a shift
table says how far the next possible end is, so that most of a document is
never looked at; where the shift is zero, the words select a bucket of
windows, and those are compared directly.

Items are read in blocks of a bounded number of windows. Each block is
broadcast and searched for in all documents, so the test set may grow.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import corpus

WINDOW_WORDS = 10
#: Words at a window's end that select its shift and its bucket.
SUFFIX_WORDS = 3
#: Windows searched for at once; a Python worker holds this many.
BLOCK_WINDOWS = 200_000

#: Lower-cases A-Z and turns every other ASCII character than digits and letters into a space.
_TO_WORDS = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256)
)

Window = tuple[bytes, ...]


def words_of(text: str | None) -> list[bytes]:
    """A text's words as lower-cased UTF-8: runs of ASCII letters, digits and all non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


def windows(text: str | None, size: int = WINDOW_WORDS) -> Iterator[Window]:
    """Every run of ``size`` words; a shorter text is one window, a text without words has none."""
    found = words_of(text)
    for at in range(max(len(found) - size, 0) + 1 if found else 0):
        yield tuple(found[at : at + size])


class Search:
    """Shift table and buckets for windows that all have the same number of words."""

    def __init__(self, items: dict[Window, set[str]]):
        self.length = len(next(iter(items)))
        self.suffix = min(SUFFIX_WORDS, self.length)
        self.furthest = self.length - self.suffix + 1
        self.shift: dict[Window, int] = {}
        self.buckets: dict[Window, list[tuple[list[bytes], set[str]]]] = {}
        for window, ids in items.items():
            for end in range(self.suffix, self.length + 1):
                part = window[end - self.suffix : end]
                self.shift[part] = min(self.shift.get(part, self.furthest), self.length - end)
            self.buckets.setdefault(window[self.length - self.suffix :], []).append((list(window), ids))

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """The first word and the items of every window that occurs in ``words``, in order."""
        end, suffix, shift = self.length, self.suffix, self.shift
        while end <= len(words):
            part = tuple(words[end - suffix : end])
            skip = shift.get(part, self.furthest)
            if not skip:
                here = words[end - self.length : end]
                for window, ids in self.buckets[part]:
                    if window == here:
                        yield end - self.length, ids
            end += skip or 1


def compile_searches(found: Iterable[tuple[Window, str | None]]) -> list[Search]:
    """One search per window length for pairs of window and item; an item without an id counts for none."""
    by_length: dict[int, dict[Window, set[str]]] = {}
    for window, item in found:
        ids = by_length.setdefault(len(window), {}).setdefault(window, set())
        if item is not None:
            ids.add(item)
    return [Search(items) for _, items in sorted(by_length.items())]


def leaked_passages(words: list[bytes], searches: list[Search]) -> tuple[list[tuple[int, int]], set[str]]:
    """Passages (first word, word after the last) covered by windows, joined where they meet, and their items."""
    spans, items = [], set()
    for search in searches:
        for first, ids in search.occurrences(words):
            spans.append((first, first + search.length))
            items |= ids
    joined: list[tuple[int, int]] = []
    for first, after in sorted(spans):
        if joined and first <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(after, joined[-1][1]))
        else:
            joined.append((first, after))
    return joined, items


def _blocks(items: DataFrame, size: int) -> Iterator[list[tuple[Window, str | None]]]:
    """The windows of all items in blocks; only one block is in the driver's memory."""
    block = []
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        for window in windows(row.text):
            block.append((window, row.item_id))
            if len(block) == size:
                yield block
                block = []
    if block:
        yield block


_PASSAGES = "n_words long, passages array<struct<first: long, after: long>>, item_ids array<string>"
_ARROW = {
    "n_words": pa.int64(),
    "passages": pa.list_(pa.struct([("first", pa.int64()), ("after", pa.int64())])),
    "item_ids": pa.list_(pa.string()),
}


def _search(documents: DataFrame, block: list[tuple[Window, str | None]]) -> DataFrame:
    """``documents`` (a key column and ``text``) with the passages that windows of one block cover."""
    key = documents.schema[0]
    shared = documents.sparkSession.sparkContext.broadcast(block)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = compile_searches(shared.value)
        for batch in batches:
            n_words, passages, item_ids = [], [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                spans, items = leaked_passages(words, searches)
                n_words.append(len(words))
                passages.append([{"first": a, "after": b} for a, b in spans])
                item_ids.append(sorted(items))
            columns = [pa.array(x, t) for x, t in zip((n_words, passages, item_ids), _ARROW.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [key.name, *_ARROW])

    return documents.mapInArrow(scan, f"`{key.name}` {key.dataType.simpleString()}, {_PASSAGES}")


def find_leaks(documents: DataFrame, items: DataFrame, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """(doc_id, n_words, passages, item_ids) for every row of ``documents`` (doc_id, text).

    ``passages`` are the runs of words (first, and the one after the last) that
    are covered by windows of ``items`` (item_id, text); ``item_ids`` names the
    items, as sorted text. A NULL or empty text has no words. Items without
    words are never found; passages of an item without an id are reported, but
    name no item. Repeated rows are each reported, other columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    blocks = _blocks(items, block_windows)
    first, second = next(blocks, []), next(blocks, None)
    if second is None:
        return _search(texts, first)
    # What a document holds depends on its text alone, so the blocks' findings meet by a digest of it.
    digest = F.sha2(F.col("text"), 256)
    found, block = _search(texts.select(digest.alias("digest"), "text"), first), second
    while block is not None:
        found = found.union(_search(texts.select(digest.alias("digest"), "text"), block))
        block = next(blocks, None)
    merged = found.groupBy("digest").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("passages")))).alias("passages"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"),
    )
    keyed = texts.select("doc_id", F.coalesce(digest, F.lit("")).alias("digest"))
    merged = merged.withColumn("digest", F.coalesce("digest", F.lit("")))
    return keyed.join(merged, "digest").select("doc_id", "n_words", "passages", "item_ids")


def covered_words(passages: Column) -> Column:
    """The number of words inside passages, which may overlap."""
    each = F.transform(passages, lambda p: F.sequence(p["first"], p["after"] - 1))
    return F.size(F.array_distinct(F.flatten(each))).cast("long")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document of ``documents`` comes from ``benchmark``, and a digest of the items found."""
    found = find_leaks(corpus.table(spark, data_dir, "documents"), corpus.table(spark, data_dir, "benchmark"))
    hit = covered_words(F.col("passages"))
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
