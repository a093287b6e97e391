"""Text normalisation expressions used by the cleaning steps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of letters or decimal digits in any script, or a maximal run
# of anything else.
_RUNS = r"([\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+)"
_WORD_START = r"^[\p{L}\p{Nd}]"


def trim_spaces(col: Column) -> Column:
    """Removes leading and trailing U+0020 spaces only; tabs and other spaces stay."""
    return F.call_function("btrim", col, F.lit(" "))


def _recased(change: Callable[[Column], Column], text: Column) -> Column:
    """``text`` with the case of its characters changed, but for those that would become several."""
    each = F.transform(F.split(text, ""), lambda c: F.when(F.char_length(change(c)) == 1, change(c)).otherwise(c))
    return F.when(F.char_length(change(text)) == F.char_length(text), change(text)).otherwise(F.array_join(each, ""))


def title_case(col: Column) -> Column:
    """Upper-cases the first character of every run of letters and digits and lower-cases the rest.

    Every other character (spaces, apostrophes, hyphens, punctuation) separates
    runs and is kept as is, so ``o'brien`` becomes ``O'Brien`` and
    ``slow-network`` becomes ``Slow-Network``. A letter like ``ß``, whose other
    case has two characters, stays, so a second pass changes nothing. Spark's ``initcap`` only splits
    on spaces, hence the run-wise form.
    """
    runs = F.regexp_extract_all(col, F.lit(_RUNS), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(_WORD_START),
            F.concat(_recased(F.upper, F.substring(r, 1, 1)), _recased(F.lower, F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    # Nearly all texts are English words with spaces between them, for which the built-in does the same.
    return F.when(col.rlike("^[A-Za-z ]*$"), F.initcap(col)).when(col.isNotNull(), F.array_join(cased, ""))


def normalize_status(col: Column, statuses: tuple[str, ...]) -> Column:
    """Matches a status ignoring surrounding spaces and case; anything else is ``Unknown``."""
    key = F.lower(trim_spaces(col))
    expr = F.lit("Unknown")
    for s in reversed(statuses):
        expr = F.when(key == s.lower(), F.lit(s)).otherwise(expr)
    return expr
