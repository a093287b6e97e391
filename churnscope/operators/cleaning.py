"""Customer cleaning: defaults, repairs, reason normalisation and duplicate removal.

The steps are pure projections except :func:`remove_duplicates`, which needs
one exchange on ``customer_id``. :func:`clean_customer_base` chains them in
the order the analytics depend on; every KPI reads its result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions import age_group, tenure_segment, title_case, trim_spaces
from churnscope.schemas import CUSTOMER_COLUMNS

# Price-related reasons, after title-casing, that mean the same thing, and
# the label they are merged into.
PRICE_SYNONYMS = ("Price Too High", "Price High", "Expensive")
PRICE_LABEL = "High Price"
NO_REASON = "Not applicable"

VALID_AGE = (18, 100)
DEFAULT_AGE = 35


Columns = dict[str, Column]


def _replace(df: DataFrame, rewrite) -> DataFrame:
    """Applies a column rewrite in one projection, keeping the column order."""
    cols = rewrite({c: F.col(c) for c in df.columns})
    return df.select(*[cols[c].alias(c) for c in df.columns])


def _fill(c: Columns) -> Columns:
    out = dict(c)
    out.update(
        dependents=F.coalesce(c["dependents"], F.lit(0)),
        tenure_months=F.coalesce(c["tenure_months"], F.lit(0)),
        monthly_charges=F.coalesce(c["monthly_charges"], F.lit(0).cast("decimal(10,2)")),
        churn_reason=F.coalesce(c["churn_reason"], F.lit(NO_REASON)),
        total_charges=F.coalesce(
            c["total_charges"], (c["monthly_charges"] * c["tenure_months"]).cast("decimal(10,2)")
        ),
    )
    return out


def _repair(valid_age: tuple[int, int], default_age: int):
    lo, hi = valid_age

    def rewrite(c: Columns) -> Columns:
        out = dict(c)
        age = c["age"]
        out.update(
            age=F.when((age < lo) | (age > hi), F.lit(default_age)).otherwise(age),
            monthly_charges=F.abs(c["monthly_charges"]),
            tenure_months=F.abs(c["tenure_months"]),
        )
        return out

    return rewrite


def _normalize(c: Columns) -> Columns:
    return {**c, "churn_reason": title_case(trim_spaces(c["churn_reason"]))}


def _merge(synonyms: Sequence[str], label: str):
    def rewrite(c: Columns) -> Columns:
        r = c["churn_reason"]
        return {**c, "churn_reason": F.when(r.isin(*synonyms), F.lit(label)).otherwise(r)}

    return rewrite


def fill_defaults(customers: DataFrame) -> DataFrame:
    """NULL dependents, tenure and charge become 0 and a NULL reason ``Not applicable``.

    A NULL total becomes the original charge times the original tenure, both
    read before this step, so it stays NULL if either was NULL and may be
    negative. All expressions read the incoming row, as one SQL ``UPDATE``
    does; chaining ``withColumn`` would wrongly see the filled zeros.
    """
    return _replace(customers, _fill)


def repair_values(customers: DataFrame, valid_age: tuple[int, int] = VALID_AGE, default_age: int = DEFAULT_AGE) -> DataFrame:
    """Out-of-range ages become ``default_age``; charge and tenure lose their sign.

    NULL age is kept; the total is not touched even when negative.
    """
    return _replace(customers, _repair(valid_age, default_age))


def normalize_reasons(customers: DataFrame) -> DataFrame:
    """Trims U+0020 spaces from ``churn_reason`` and title-cases every run of letters and digits."""
    return _replace(customers, _normalize)


def merge_reasons(customers: DataFrame, synonyms: Sequence[str] = PRICE_SYNONYMS, label: str = PRICE_LABEL) -> DataFrame:
    """Reasons exactly equal to one of ``synonyms`` become ``label``; others are unchanged."""
    return _replace(customers, _merge(synonyms, label))


def remove_duplicates(customers: DataFrame) -> DataFrame:
    """Deletes every row of any non-NULL id that occurs more than once; NULL-id rows stay.

    The repeated ids are found by a partially aggregated count and removed
    with an anti join, so a single very frequent id is collapsed map-side
    rather than sorted in one task. AQE broadcasts the repeated-id list only
    when its measured size is under the broadcast threshold.
    """
    repeated = (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("customer_id")
    )
    return customers.join(repeated, "customer_id", "left_anti").select(*customers.columns)


def clean_customer_base(customers: DataFrame) -> DataFrame:
    """The full cleaning: defaults, repairs, reason text, price synonyms, then duplicate removal."""
    repair = _repair(VALID_AGE, DEFAULT_AGE)
    # Defaults, repairs and title-casing composed into one projection, each
    # reading the previous step's values; the synonym merge reads the
    # title-cased reason twice, so it gets its own projection and the text is
    # title-cased once per row.
    cased = _replace(customers.select(*CUSTOMER_COLUMNS), lambda c: _normalize(repair(_fill(c))))
    return remove_duplicates(_replace(cased, _merge(PRICE_SYNONYMS, PRICE_LABEL)))


def clean_customers(base: DataFrame, as_of: dt.date) -> DataFrame:
    """Reporting projection with age group, tenure segment and days since signup.

    ``days_as_customer`` counts from signup to ``as_of`` and keeps counting
    after churn.
    """
    c = F.col
    return base.select(
        "customer_id",
        "gender",
        "age",
        age_group(c("age")).alias("age_group"),
        "married",
        "dependents",
        "education_level",
        "tenure_months",
        tenure_segment(c("tenure_months")).alias("tenure_segment"),
        "contract_type",
        "monthly_charges",
        "total_charges",
        "churned",
        "churn_reason",
        "signup_date",
        F.datediff(F.lit(as_of), c("signup_date")).alias("days_as_customer"),
    )


def early_churners(base: DataFrame, months: int = 6) -> DataFrame:
    """All columns of churned customers whose tenure is below ``months``."""
    return base.where((F.col("churned") == F.lit(True)) & (F.col("tenure_months") < months))
