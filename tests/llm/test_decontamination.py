"""Benchmark passages in documents, against a search that tries every window at every place.

All texts and items are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest

from churnscope.llm import decontamination as leaks


def every_place(text, items, size=10):
    """Words, covered words and items of ``text``, by comparing every window of every item with every place."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, content in items:
        inside = split(content)
        length = min(size, len(inside))
        for at in range(len(inside) - length + 1 if inside else 0):
            for place in range(len(words) - length + 1):
                if words[place : place + length] == inside[at : at + length]:
                    hit.update(range(place, place + length))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.fixture(scope="module")
def tables(spark):
    draw = random.Random(4)
    text = lambda n: draw.choice(" \n-").join(draw.choice(["aa", "Bb", "c", "ÉD", "e1", "ü"]) for _ in range(n))
    items = [(i, text(draw.choice([1, 3, 9, 10, 11, 14]) + 4)) for i in range(12)]
    items += [(3, text(12)), (50, None), (51, " .. "), (52, "one"), (52, "one"), (100, items[0][1])]
    docs = [(i, text(draw.randrange(60)) + " " + (draw.choice(items)[1] or "").upper() if i % 3 else text(40)) for i in range(60) if i]
    docs = [(i, t + f" {items[i % 12][1]}, {text(5)}") for i, t in docs]
    docs += [(70, None), (71, ""), (72, "one two"), (72, "one two"), (None, "One"), (2**60 + 1, items[1][1] * 50)]
    schema = "text string, extra int"
    return (
        docs,
        items,
        spark.createDataFrame([(*d, 1) for d in docs], f"doc_id long, {schema}"),
        spark.createDataFrame([(*i, 1) for i in items], f"item_id long, {schema}"),
    )


@pytest.mark.parametrize("block", [leaks.BLOCK_WINDOWS, 7])
def test_finds_what_a_full_comparison_finds(tables, block):
    docs, items, documents, benchmark = tables
    found = leaks.find_leaks(documents, benchmark, block)
    got = found.select("doc_id", "n_words", leaks.covered_words(found.passages).alias("hit"), "item_ids").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((i, *every_place(t, items))) for i, t in docs)


def test_empty_tables_and_items_without_an_id(spark):
    documents = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "B c")], "item_id long, text string")
    assert [tuple(r) for r in leaks.find_leaks(documents, items).collect()] == [(1, 3, [(1, 3)], [])]
    assert [tuple(r) for r in leaks.find_leaks(documents, items.limit(0)).collect()] == [(1, 3, [], [])]
    assert leaks.find_leaks(documents.limit(0), items).count() == 0
