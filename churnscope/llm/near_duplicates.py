"""Near-duplicate documents by SuperMinHash signatures, banding and exact verification.

Every document is the set of its distinct word shingles. SuperMinHash (Ertl,
2017) gives each shingle one random permutation of the signature positions;
a position keeps the smallest rank it was given, and a document is finished
as soon as no later rank can lower any position, which for a text of some
hundred words is after two or three ranks. Documents that agree on a band of
positions become candidates; candidates are compared on their full sets, and
the links that hold are joined into groups by union-find.

Copies and hot groups: equal sets are represented by one document before
banding. A cluster of candidates that is too large for one task is cut into
blocks and every pair of blocks is compared by a task of its own, where a
pair already connected is never compared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log, log1p

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import corpus
from churnscope.llm.components import connected_components

SHINGLE_WORDS = 5
#: Two documents are linked when 100 * |A and B| >= PERCENT * |A or B|, unless a caller names another percentage.
PERCENT = 85
#: Signature positions of one band.
BAND_ROWS = 6
#: How likely a pair at the threshold may share no band, about.
MISSED = 1e-5
#: Shingles of one block of a candidate cluster; a task holds two blocks.
BLOCK_SHINGLES = 1_000_000
#: Shingles whose permutations are drawn together, which bounds a task's memory.
_CHUNK = 16_384

_ODD = np.random.default_rng(5).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def bands_for(percent: int) -> int:
    """Bands that a signature needs to find pairs of ``percent`` similarity; it has ``BAND_ROWS`` positions for each."""
    return max(1, round(log(MISSED) / log1p(-((min(percent, 99) / 100) ** BAND_ROWS))))


def _mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of ``words`` words.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words is one shingle; a NULL or blank text has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    count = len(found) - size + 1
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total += hashes[i : i + count] * _ODD[i]
    return np.unique(_mix(total))


def superminhash(sets: list[np.ndarray], length: int = bands_for(PERCENT) * BAND_ROWS) -> np.ndarray:
    """One row of ``length`` ranks for each non-empty set.

    A rank is the step at which a position was reached in the upper 32 bits
    and a random fraction in the lower 32. Sets are taken in order of size,
    so that the small ones, which need most steps, share them.
    """
    out = np.full((len(sets), length), np.iinfo(np.uint64).max, np.uint64)
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    start = 0
    while start < len(order):
        stop, size = start + 1, len(sets[order[start]])
        while stop < len(order) and size + len(sets[order[stop]]) <= _CHUNK:
            size += len(sets[order[stop]])
            stop += 1
        rows = order[start:stop]
        owner = np.repeat(np.arange(len(rows)), [len(sets[i]) for i in rows])
        elements = np.concatenate([sets[i] for i in rows])
        ranks = out[rows]
        for at in range(0, len(elements), _CHUNK):
            _lower(ranks, owner[at : at + _CHUNK], elements[at : at + _CHUNK])
        out[rows] = ranks
        start = stop
    return out


def _lower(ranks: np.ndarray, owner: np.ndarray, elements: np.ndarray) -> None:
    """Lowers ``ranks`` by the permutations of ``elements``, stopping each document early."""
    length = ranks.shape[1]
    flat = ranks.reshape(-1)
    places = np.tile(np.arange(length, dtype=np.uint16), (len(elements), 1))
    rows = np.arange(len(elements))
    for step in range(length):
        drawn = _mix(elements + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64))
        pick = step + (((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(length - step)) >> np.uint64(32)).astype(np.int64)
        position = places[rows, pick]
        places[rows, pick] = places[rows, step]
        np.minimum.at(flat, owner * length + position, (np.uint64(step) << np.uint64(32)) | (drawn >> np.uint64(32)))
        open_rows = ranks.max(axis=1) >= (np.uint64(step + 1) << np.uint64(32))
        keep = open_rows[owner]
        if not keep.any():
            return
        if keep.mean() < 0.7:
            owner, elements, places = owner[keep], elements[keep], places[keep]
            rows = np.arange(len(elements))


def band_keys(ranks: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each signature; equal keys mean equal bands."""
    bands = ranks.shape[1] // BAND_ROWS
    split = ranks.reshape(len(ranks), bands, BAND_ROWS)
    total = np.broadcast_to(np.arange(bands, dtype=np.uint64), split.shape[:2]).copy()
    for i in range(BAND_ROWS):
        total = _mix(total * _ODD[i] + split[:, :, i])
    return total.view(np.int64)


def _features(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    length = bands_for(percent) * BAND_ROWS
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.iloc[at : at + 500]
            sets = [shingle_set(x) for x in part["text"]]
            some = [i for i, s in enumerate(sets) if len(s)]
            keys: list = [None] * len(sets)
            if some:
                found = band_keys(superminhash([sets[i] for i in some], length))
                for i, row in zip(some, found, strict=True):
                    keys[i] = row
            yield pd.DataFrame(
                {
                    "doc_id": part["doc_id"].to_numpy(),
                    "n_shingles": [len(s) for s in sets],
                    "set_id": [xxhash.xxh3_128_hexdigest(s.tobytes()) if len(s) else None for s in sets],
                    "bands": keys,
                }
            )


def spanning_links(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links between similar sets that connect all that are connected, and no others.

    Sets are visited by size. Similar sets must share one of their rarest
    shingles (prefix filter), so an index over those finds every partner;
    partners already in the same group are passed over, others are compared
    in full.
    """
    if len(sets) < 2:
        return []
    _, token, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rarity = np.empty(len(often), np.int64)
    rarity[np.argsort(often, kind="stable")] = np.arange(len(often))
    shared = often[np.argsort(often, kind="stable")] > 1
    ends = np.cumsum([len(s) for s in sets])
    ranked = [np.sort(x) for x in np.split(rarity[token], ends[:-1])]

    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    index: dict[int, dict[int, list[int]]] = {}
    present = np.zeros(len(often), bool)
    links = []
    for x in sorted(range(len(sets)), key=lambda i: len(sets[i])):
        mine, size = ranked[x], len(ranked[x])
        prefix = mine[: size - (percent * size + 99) // 100 + 1]
        prefix = prefix[shared[prefix]].tolist()
        present[mine] = True
        compared = set()
        for t in prefix:
            for group, members in index.get(t, {}).items():
                if root(group) == root(x):
                    continue
                for y in members:
                    if y in compared:
                        continue
                    compared.add(y)
                    if 100 * len(ranked[y]) < percent * size:
                        continue
                    both = int(np.count_nonzero(present[ranked[y]]))
                    if 100 * both >= percent * (size + len(ranked[y]) - both):
                        links.append((x, y))
                        parent[root(x)] = root(y)
                        break
        present[mine] = False
        for t in prefix:
            index.setdefault(t, {}).setdefault(root(x), []).append(x)
    return links


def _verify(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    ids = rows["doc_id"].to_numpy()
    found = spanning_links([shingle_set(x) for x in rows["text"]], percent)
    return pd.DataFrame({"a": [ids[x] for x, _ in found], "b": [ids[y] for _, y in found]}, dtype="int64")


def near_duplicate_groups(documents: DataFrame, folder: str | None = None, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents`` (doc_id, text).

    Documents are linked when they share at least ``percent`` of their shingles.
    ``component_id`` is the smallest document id reachable over links, the
    document itself included, and ``kept`` marks that document. Rows that
    share an id are one document. A document without words is linked with
    nothing; a row without an id gets a NULL component and is kept. Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    spark = documents.sparkSession
    folder = folder or corpus.run_folder(spark, "near-duplicates")
    # Ids travel as text: beside NULLs, pandas would hold them as floating-point numbers.
    found = documents.select(F.col("doc_id").cast("long").cast("string"), "text").mapInPandas(
        lambda batches: _features(batches, percent), "doc_id string, n_shingles long, set_id string, bands array<long>"
    )
    features = corpus.store(
        found.withColumn("doc_id", F.col("doc_id").cast("long")),
        folder,
        "features",
    )
    usable = features.where("doc_id IS NOT NULL AND set_id IS NOT NULL")
    firsts = usable.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    copies = usable.select("doc_id", "set_id").join(firsts, "set_id").where("doc_id <> first_id")

    entries = (
        usable.join(firsts.select(F.col("first_id").alias("doc_id"), "set_id"), ["doc_id", "set_id"])
        .select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    )
    shared = entries.groupBy("band").agg(F.min("doc_id").alias("lead"), F.max("doc_id").alias("last")).where("lead < last")
    candidates = entries.join(shared.select("band", "lead"), "band").where("doc_id <> lead")
    clusters = connected_components(candidates.select(F.col("doc_id").alias("a"), F.col("lead").alias("b")), folder, "candidates")

    verified = _verified_links(documents, usable.join(firsts, "set_id").where("doc_id = first_id"), clusters, percent)
    links = verified.union(copies.select("doc_id", "first_id"))
    groups = connected_components(links, folder, "groups").withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id")
    return features.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def _verified_links(documents: DataFrame, firsts: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Spanning links (a, b) of the similar documents within each candidate cluster."""
    members = clusters.withColumnRenamed("node", "doc_id").join(
        firsts.groupBy("doc_id").agg(F.sum("n_shingles").alias("n_shingles")), "doc_id"
    )
    sizes = members.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.expr("filter(sequence(0, blocks - 1), x -> x <> block OR blocks = 1)")
    paired = (
        members.join(sizes, "component")
        .withColumn("block", block)
        .select("doc_id", "component", "block", F.explode(others).alias("other"))
        .select("doc_id", "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    )
    texts = documents.select(F.col("doc_id").cast("long"), "text").where("text IS NOT NULL")
    return texts.join(paired, "doc_id").groupBy("component", "i", "j").applyInPandas(lambda rows: _verify(rows, percent), "a long, b long")


def drop_near_duplicates(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row of each group of near duplicates, with all its columns; rows without an id stay."""
    kept = near_duplicate_groups(documents, percent=percent).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    first = documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return first.select(documents.columns).union(documents.where("doc_id IS NULL"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(corpus.table(spark, data_dir, "documents"))
