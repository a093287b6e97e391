"""Secrets in texts: fixed patterns, and random strings told from ordinary ones.

Three patterns find assignments, access keys and hexadecimal strings. Other
long strings are judged by two first-order Markov models over characters, one
of random strings and one of ordinary identifiers: the logarithm of the ratio
of both likelihoods says how much likelier a string is to be random. The
models are counted from the long strings of the given documents themselves,
labelled by whether a pattern matches them. Everything is built from column
expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import corpus

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEXADECIMAL = r"[0-9a-f]{16,}"
#: Characters an assigned value must have.
LEAST_VALUE = 12
#: Strings that the Markov models judge.
CANDIDATE = r"[A-Za-z0-9+/_-]{16,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
#: Weight of a character's overall frequency, in pairs seen: a rare string must not count as typical.
PRIOR = 500
#: Least log-likelihood ratio of a random string, in nats.
LEAST_RATIO = 12.0
#: Spans that start together are listed in this order.
KINDS = ("assign", "access", "hex", "random")

MASK = "[secret]"


#: Matches handled together. A text may hold thousands, and an array grows by being copied.
GROUP = 100
#: Characters masked together, at least; texts are cut into at most MASKED_PARTS parts.
MASKED_CHARS, MASKED_PARTS = 10_000, 100

_SPANS = "array<struct<start:int,stop:int,order:int,found:string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _grouped(items: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of every ``GROUP`` neighbouring items."""
    starts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(GROUP))).otherwise(F.expr("array()").cast("array<int>"))
    return F.transform(starts, lambda at: _let(F.slice(items, at, GROUP), use))


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost non-overlapping matches as (start, stop, order, found), in code points.

    Matches and the stretches between them alternate, so their lengths add up
    to the positions: first within groups of matches, then over the groups.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")
    matches = F.filter(F.arrays_zip(found, F.split(text, pattern, -1).alias("gap")), lambda x: x["found"].isNotNull())
    order = F.lit(KINDS.index(kind))
    empty = lambda kind: F.struct(F.lit(0).alias("at"), F.expr("array()").cast(kind).alias("spans"))

    def after(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        stop = start + F.length(x["found"])
        span = F.struct(start.alias("start"), stop.alias("stop"), order.alias("order"), x["found"].alias("found"))
        return F.struct(stop.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def behind(done: Column, group: Column) -> Column:
        moved = F.transform(
            group["spans"],
            lambda x: F.struct(
                (x["start"] + done["at"]).alias("start"), (x["stop"] + done["at"]).alias("stop"), x["order"].alias("order"), x["found"].alias("found")
            ),
        )
        return F.struct((done["at"] + group["at"]).alias("at"), F.concat(done["spans"], F.array(moved)).alias("spans"))

    placed = _let(matches, lambda all_: _grouped(all_, lambda group: F.aggregate(group, empty(_SPANS), after)))
    joined = F.aggregate(placed, empty(f"array<{_SPANS}>"), behind, lambda done: F.flatten(done["spans"]))
    return F.when(F.regexp_like(text, F.lit(pattern)), joined).otherwise(F.expr("array()").cast(_SPANS))


def scan(documents: DataFrame) -> DataFrame:
    """``documents`` with ``base_spans`` (pattern matches) and ``strings`` (other long strings)."""
    text = F.coalesce("text", F.lit(""))
    long_value = lambda x: F.length(F.regexp_extract(x["found"], ASSIGNMENT, 1)) >= LEAST_VALUE
    base = F.array_sort(
        F.concat(
            F.filter(_spans(text, ASSIGNMENT, "assign"), long_value),
            _spans(text, ACCESS_KEY, "access"),
            _spans(text, HEXADECIMAL, "hex"),
        )
    )
    return documents.withColumns({"base_spans": base, "strings": _spans(text, CANDIDATE, "random")})


def _with_cover(spans: Column, use: Callable[[Callable[[Column], Column]], Column]) -> Column:
    """``use`` of a test whether a span overlaps one of the sorted ``spans``, which looks into few groups of them."""
    groups = _grouped(
        spans,
        lambda group: F.struct(
            F.array_min(F.transform(group, lambda b: b["start"])).alias("start"),
            F.array_max(F.transform(group, lambda b: b["stop"])).alias("stop"),
            group.alias("spans"),
        ),
    )
    meets = lambda a, b: (a["start"] < b["stop"]) & (b["start"] < a["stop"])
    return _let(groups, lambda all_: use(lambda x: F.exists(all_, lambda g: meets(g, x) & F.exists(g["spans"], lambda b: meets(b, x)))))


def _code(text: Column, at: Column) -> Column:
    """Index in the alphabet of the character at a position of ``text``."""
    return F.instr(F.lit(ALPHABET), F.substring(text, at, F.lit(1))) - 1


def _pairs(text: Column) -> Column:
    """Codes of a string's neighbouring characters, each pair as one number."""
    return F.transform(
        F.sequence(F.lit(1), F.length(text) - 1), lambda i: _code(text, i) * len(ALPHABET) + _code(text, i + 1)
    )


def train(scanned: DataFrame) -> list[float]:
    """Log-likelihood ratio of random against ordinary for each pair of characters.

    The table has one entry per pair of the alphabet, whatever the input. How
    often a character follows another is smoothed towards how often it occurs
    at all.
    """
    size = len(ALPHABET)
    labelled = _with_cover(
        F.col("base_spans"),
        lambda covered: F.transform("strings", lambda x: F.struct(covered(x).alias("random"), x["found"].alias("found"))),
    )
    samples = scanned.select(F.inline(labelled)).select("random", F.explode(_pairs(F.col("found"))).alias("pair"))
    seen = samples.groupBy("pair").agg(F.count_if("random").alias("random"), F.count_if(~F.col("random")).alias("plain"))
    same_first, same_second = f"(PARTITION BY id DIV {size})", f"(PARTITION BY id % {size})"

    def likelihood(count: str) -> str:
        n = f"coalesce({count}, 0)"
        overall = f"(sum({n}) OVER {same_second} + 1) / (sum({n}) OVER () + {size})"
        return f"({n} + {PRIOR} * {overall}) / (sum({n}) OVER {same_first} + {PRIOR})"

    ratio = f"log({likelihood('random')}) - log({likelihood('plain')})"
    table = scanned.sparkSession.range(size * size).join(seen, F.col("id") == F.col("pair"), "left")
    found = table.select("id", F.expr(ratio).alias("ratio")).agg(F.array_sort(F.collect_list(F.struct("id", "ratio"))).alias("all"))
    return [x["ratio"] for x in found.first()["all"]]


def find_secrets(scanned: DataFrame, ratios: list[float]) -> DataFrame:
    """Adds ``spans``: the pattern matches, and random strings that no pattern covers."""
    table = F.split(F.lit(" ".join(f"{x:.5f}" for x in ratios)), " ").cast("array<double>")
    score = lambda text: F.aggregate(_pairs(text), F.lit(0.0), lambda total, p: total + F.get(table, p))
    base = F.col("base_spans")
    random = _with_cover(base, lambda covered: F.filter("strings", lambda x: ~covered(x) & (score(x["found"]) >= LEAST_RATIO)))
    return scanned.withColumn("spans", F.array_sort(F.concat(base, random))).drop("strings")


def _listed(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["order"]), x["start"], x["stop"])), ",")


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with a mark in place of each stretch that the sorted ``spans`` cover, put together from its parts."""

    def part(start: Column, size: Column, spans: Column) -> Column:
        here = F.filter(spans, lambda x: (x["start"] < start + size) & (x["stop"] > start))
        inside = lambda whole, since, count: F.substring(whole, since - start + 1, count)
        return _let(
            F.substring(text, start + 1, size),
            lambda whole: F.aggregate(
                here,
                F.struct(start.alias("at"), F.lit("").alias("out")),
                lambda done, x: F.struct(
                    F.greatest(done["at"], x["stop"]).alias("at"),
                    F.when(x["start"] < done["at"], done["out"])
                    .otherwise(F.concat(done["out"], inside(whole, done["at"], x["start"] - done["at"]), F.lit(MASK)))
                    .alias("out"),
                ),
                lambda done: F.concat(done["out"], inside(whole, done["at"], size)),
            ),
        )

    size = F.greatest(F.lit(MASKED_CHARS), F.ceil(F.length(text) / MASKED_PARTS).cast("int"))
    return _let(
        F.struct(size.alias("size"), spans.alias("spans")),
        lambda by: F.array_join(
            F.transform(F.sequence(F.lit(0), F.length(text), by["size"]), lambda start: part(start, by["size"], by["spans"])), ""
        ),
    )


def mask_secrets(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by a mark and ``n_chars`` counted anew.

    Texts without secrets, NULL ones included, stay as they are, and so do repeated rows. What the scan finds is
    stored, as both the models and the masking need it.
    """
    whole = documents.select(F.struct(*documents.columns).alias("document"), "text")
    text = F.col("text")
    scanned = corpus.store(scan(whole), folder or corpus.run_folder(documents.sparkSession, "masked"), "scanned")
    changed = find_secrets(scanned, train(scanned)).withColumn("text", F.when(F.size("spans") > 0, _masked(text, F.col("spans"))).otherwise(text))
    new = {"text": text}
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        new["n_chars"] = F.when(F.size("spans") > 0, length).otherwise(F.col("document.n_chars")).alias("n_chars")
    return changed.select(*[new.get(c, F.col(f"document.`{c}`")) for c in documents.columns])


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of secrets for every row of ``documents``, repeated ones too; a NULL text has none."""
    documents = corpus.table(spark, data_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    scanned = corpus.store(scan(documents).drop("text"), corpus.run_folder(spark, "secrets"), "scanned")
    count = lambda kind: F.size(F.filter("base_spans", lambda x: x["order"] == KINDS.index(kind))).cast("long")
    return find_secrets(scanned, train(scanned)).select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(_listed(F.col("base_spans")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
