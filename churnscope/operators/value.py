"""What customers are expected to bring in, given how long others on their contract stay."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.operators.trends import retention_survival_curve

MONTHS_AHEAD = 12


def months_ahead(curve: DataFrame, months: int = MONTHS_AHEAD) -> DataFrame:
    """Per contract type and tenure month: the chance to stay ``months`` longer, and how many of them to expect.

    ``curve`` has one row per contract type and month (:func:`churnscope.operators.trends.retention_survival_curve`)
    and keeps its last value beyond its end. Months in which nobody is left have no chances.
    """
    order = Window.partitionBy("contract_type").orderBy("month")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ahead = curve.select(
        "contract_type",
        "month",
        "survival",
        *[F.coalesce(F.lead("survival", k).over(order), F.last("survival").over(whole)).alias(f"s{k}") for k in range(1, months + 1)],
    )
    chances = [F.try_divide(F.col(f"s{k}"), F.col("survival")) for k in range(1, months + 1)]
    return ahead.select(
        "contract_type", "month", chances[-1].alias("stays"), reduce(lambda a, b: a + b, chances).alias("months")
    )


def expected_customer_revenue(base: DataFrame, months: int = MONTHS_AHEAD) -> DataFrame:
    """Revenue to expect from each active customer over the next ``months``.

    A customer with tenure t pays its monthly charge in k months with the chance S(t + k) / S(t), S being the survival
    curve of its contract type. The curves are a small table, looked up by contract type and tenure.
    """
    chances = months_ahead(retention_survival_curve(base), months).select(F.col("contract_type").alias("on_contract"), "month", "stays", "months")
    active = base.where(F.col("customer_id").isNotNull() & (F.col("churned") == F.lit(False)))
    here = F.col("contract_type").eqNullSafe(F.col("on_contract")) & (F.col("tenure_months") == F.col("month"))
    return active.join(chances, here, "left").select(
        "customer_id",
        "contract_type",
        "tenure_months",
        "monthly_charges",
        F.col("stays").alias(f"retention_{months}m"),
        (F.col("monthly_charges").cast("double") * F.col("months")).alias("expected_revenue"),
    )
