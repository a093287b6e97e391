"""Which troubles come before customers leave, in which order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions import exact_double_mean, pct

#: A trouble is a day on which a measure of usage is above 0, named as follows.
TROUBLES = {"complaints_filed": "Complaint", "payment_delay_days": "Late payment", "support_tickets": "Support ticket"}
STEPS, DAYS = 3, 90


def paths_to_churn(base: DataFrame, usage: DataFrame, since: dt.date, as_of: dt.date) -> DataFrame:
    """Per sequence of the last three troubles: how many customers had it, how many of them left, and how soon.

    Troubles count within 90 days before a customer's end: its departure, or ``as_of`` for subscribers. Who left
    before ``since`` is left out. Usage is first reduced to one row per customer and day, which also removes repeated
    rows, so a customer has at most 91 rows here. ``avg_days_to_churn`` runs from the last trouble to the departure.
    """
    left = F.col("churned") == F.lit(True)
    ends = base.where(
        F.col("customer_id").isNotNull() & ((F.col("churned") == F.lit(False)) | (left & (F.col("churn_date") >= F.lit(since))))
    ).select("customer_id", "churned", F.when(left, F.col("churn_date")).otherwise(F.lit(as_of)).alias("end"))
    troubled = " OR ".join(f"{measure} > 0" for measure in TROUBLES)
    days = (
        usage.where(F.col("customer_id").isNotNull() & (F.col("activity_date") >= F.date_sub(F.lit(since), DAYS)))
        .where(troubled)
        .groupBy("customer_id", F.col("activity_date").alias("day"))
        .agg(*[F.max(measure).alias(measure) for measure in TROUBLES])
    )
    kinds = F.array_compact(F.array(*[F.when(F.col(measure) > 0, kind) for measure, kind in sorted(TROUBLES.items(), key=lambda x: x[1])]))
    near_end = F.col("day").between(F.date_sub("end", DAYS), F.col("end"))
    found = (
        days.join(ends, "customer_id")
        .where(near_end)
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_list(F.struct("day", kinds.alias("kinds")))).alias("days"))
        .select("customer_id", F.array_max("days.day").alias("last"), F.flatten("days.kinds").alias("steps"))
    )
    path = F.array_join(F.slice("steps", F.greatest(F.size("steps") - STEPS + 1, F.lit(1)), STEPS), " > ")
    waited = F.when(left, F.datediff("end", "last"))
    return (
        ends.join(found, "customer_id", "left")
        .groupBy(F.coalesce(path, F.lit("None")).alias("path"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(left).alias("churned"),
            exact_double_mean(F.sum(waited), F.count(waited)).alias("avg_days_to_churn"),
        )
        .select("path", "customers", "churned", pct(F.col("churned"), F.col("customers")).alias("churn_rate"), "avg_days_to_churn")
        .orderBy(F.col("customers").desc(), "path")
    )
