"""Spelling variants against a comparison of every word with every other. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from churnscope.llm import spelling_variants as variants


def one_edit(a, b):
    """Whether ``b`` is among all results of one edit of ``a``."""
    letters = set(b)
    cut = [(a[:i], a[i:]) for i in range(len(a) + 1)]
    results = {x + y[1:] for x, y in cut if y} | {x + c + y for x, y in cut for c in letters}
    results |= {x + c + y[1:] for x, y in cut if y for c in letters}
    return a != b and b in results


def compared(texts):
    found = Counter()
    for t in texts:
        found.update(re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    lowered = Counter()
    for w, n in found.items():
        lowered[re.sub("[A-Z]", lambda m: m[0].lower(), w)] += n
    words = {w: n for w, n in lowered.items() if len(w) >= 5 and n >= 3}
    near = {w: sorted((-words[x], x) for x in words if one_edit(w, x)) for w in words}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 2 * n else None for w, n in words.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items())


def test_one_edit_apart():
    draw = random.Random(1)
    words = ["".join(draw.choice("abé") for _ in range(draw.randrange(7))) for _ in range(150)]
    for a in words:
        for b in words:
            assert variants.one_edit_apart(a, b) == one_edit(a, b), (a, b)


@pytest.mark.parametrize("block_words", [variants.BLOCK_WORDS, 10])
def test_equals_comparing_all_words(spark, block_words):
    draw = random.Random(2)
    stems = ["".join(draw.choice("etaoxÀé") for _ in range(draw.randrange(4, 8))) for _ in range(25)]
    texts = [None, "", "x" * 100_000, "tiny ab"]
    for stem in stems:
        texts.append(f"{stem}, " * draw.randrange(3, 60))
        for _ in range(6):
            at = draw.randrange(len(stem))
            other = stem[:at] + draw.choice(["", "e", "tt"]) + stem[at + draw.randrange(2) :]
            texts += [f"{other}-{other.upper()} {other}1{other}"] * draw.randrange(1, 6)
    documents = spark.createDataFrame([(t, 1, "a") for t in texts], "text string, n int, word string")
    found = variants.spelling_variants(documents, block_words=block_words)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    expected = compared(texts)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))
    assert any(r[1] and r[2] != r[1] for r in expected)


def test_without_documents(spark):
    assert variants.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
