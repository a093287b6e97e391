"""The customer change feed: latest state, version history and win-backs.

A customer's changes are ordered by ``(changed_at, update_id)``; arrival
order never matters and repeated deliveries of an ``update_id`` count once.
Latest-change and win-back questions are answered with ``max_by``/``min``
aggregates over that ordering key, which combine map-side, and the version
history orders the whole feed with a range partition, so a customer with very
many changes does not concentrate work in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions import pct
from churnscope.functions.order import with_nearest
from churnscope.functions.rows import one_per_delivery
from churnscope.schemas import CUSTOMER_COLUMNS, UPDATE_COLUMNS


def _order_key() -> F.Column:
    return F.struct(F.col("changed_at"), F.col("update_id"))


def distinct_changes(updates: DataFrame) -> DataFrame:
    """The feed once per ``update_id``."""
    return one_per_delivery(updates)


def latest_changes(updates: DataFrame) -> DataFrame:
    """Each customer's last change: ``customer_id, op`` and the seven carried columns."""
    image = F.struct(F.col("op"), *[F.col(c) for c in UPDATE_COLUMNS])
    return (
        distinct_changes(updates)
        .groupBy("customer_id")
        .agg(F.max_by(image, _order_key()).alias("last"))
        .select("customer_id", "last.*")
    )


def apply_customer_updates(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Merges the feed into the customers: the last change per customer wins.

    A last ``delete`` removes the customer; a last ``upsert`` replaces the
    seven carried columns (NULLs included) and keeps the other 13, or adds
    the customer with those 13 NULL when it was unknown. Customers without
    changes pass through.
    """
    last = latest_changes(updates).select(
        "customer_id", F.col("op").alias("_op"), *[F.col(c).alias(f"_new_{c}") for c in UPDATE_COLUMNS]
    )
    current = base.where(F.col("customer_id").isNotNull())
    merged = current.join(last, "customer_id", "full_outer").where(
        F.col("_op").isNull() | (F.col("_op") == "upsert")
    )
    cols = []
    for c in CUSTOMER_COLUMNS:
        if c in UPDATE_COLUMNS:
            cols.append(F.when(F.col("_op") == "upsert", F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return merged.select(*cols)


def customer_state_history(updates: DataFrame) -> DataFrame:
    """One version per change with its validity interval ``[valid_from, valid_to)``.

    ``valid_to`` is the next change's time in ``(changed_at, update_id)``
    order, NULL for the current version. Changes are range-partitioned on
    the full ordering key, so one customer with very many changes is spread
    over several partitions instead of one window task; the partitions are
    frozen with a reliable checkpoint (``spark.checkpoint.dir``), each row's
    successor is found inside its partition, and the last row of a partition
    takes the first row of the next non-empty partition when it belongs to
    the same customer (a table of one row per partition).
    """
    key = ["customer_id", "changed_at", "update_id"]
    ordered = (
        distinct_changes(updates)
        .repartitionByRange(*key)
        .sortWithinPartitions(*key)
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    in_part = Window.partitionBy("part").orderBy(*key)
    nxt = F.lead(F.struct(*key)).over(in_part)
    local = ordered.select("*", nxt.alias("nxt"))
    firsts = ordered.groupBy("part").agg(F.min(F.struct(*key)).alias("first"))
    following = firsts.select("part", F.lead("first").over(Window.orderBy("part")).alias("following"))
    joined = local.join(F.broadcast(following), "part", "left")
    same_next = F.col("nxt").isNotNull() & (F.col("nxt.customer_id") == F.col("customer_id"))
    carried = (
        F.col("nxt").isNull()
        & F.col("following").isNotNull()
        & (F.col("following.customer_id") == F.col("customer_id"))
    )
    valid_to = F.when(same_next, F.col("nxt.changed_at")).when(carried, F.col("following.changed_at"))
    return joined.select(
        "customer_id",
        "update_id",
        "op",
        "contract_type",
        "payment_method",
        "monthly_charges",
        "churned",
        F.col("changed_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        (~same_next & ~carried).alias("is_current"),
    )


def previously_churned_flags(updates: DataFrame) -> DataFrame:
    """Customers with upserts: churn-marking upserts and whether a churn was later undone.

    A win-back is an upsert with ``churned`` true followed, in change order,
    by one with ``churned`` false: the earliest churn precedes the latest
    non-churn.
    """
    ups = distinct_changes(updates).where(F.col("op") == "upsert")
    first_churn = F.min(F.when(F.col("churned") == F.lit(True), _order_key()))
    last_active = F.max(F.when(F.col("churned") == F.lit(False), _order_key()))
    return ups.groupBy("customer_id").agg(
        F.sum(F.when(F.col("churned") == F.lit(True), 1).otherwise(0)).cast("long").alias("churn_updates"),
        F.coalesce(first_churn < last_active, F.lit(False)).alias("previously_churned"),
    )


def risk_scores_with_history(scores: DataFrame, flags: DataFrame) -> DataFrame:
    """The score table with ``previously_churned`` taken from the change feed (false without changes)."""
    f = flags.select("customer_id", F.col("previously_churned").alias("_flag"))
    cols = [
        F.coalesce(F.col("_flag"), F.lit(False)).alias(c) if c == "previously_churned" else F.col(c)
        for c in scores.columns
    ]
    return scores.join(f, "customer_id", "left").select(*cols)


#: Contracts from the shortest to the longest.
CONTRACT_LENGTHS = ("Monthly", "1 Year", "2 Year")
OUTCOME_DAYS = 90


def plan_change_outcomes(updates: DataFrame, until: dt.date, days: int = OUTCOME_DAYS) -> DataFrame:
    """How often do customers leave after a change of contract, price or payment method?

    Each upsert of a subscribed customer before ``until`` is compared with the customer's upsert before it and
    counted under every kind of change it makes, or as ``No change``. It led to a departure if an upsert with
    ``churned`` true follows within ``days``. NULL on either side is no change. The feed is searched in
    order without gathering a customer's changes, see :func:`churnscope.functions.order.with_nearest`.
    """
    upserts = distinct_changes(updates.where("op = 'upsert'")).select(
        "customer_id", "changed_at", "update_id", "contract_type", "monthly_charges", "payment_method", "churned"
    )
    known = F.struct("customer_id", "contract_type", "monthly_charges", "payment_method", "churned")
    departure = F.when(F.col("churned") == F.lit(True), F.struct("customer_id", "changed_at"))
    found = with_nearest(upserts, ["customer_id", "changed_at", "update_id"], {"was": known}, {"departure": departure})
    compared = found.where(
        (F.col("churned") == F.lit(False))
        & (F.col("changed_at") < F.lit(until))
        & (F.col("was.customer_id") == F.col("customer_id"))
        & (F.col("was.churned") == F.lit(False))
    )
    length = lambda contract: F.when(contract.isin(*CONTRACT_LENGTHS), F.array_position(F.array(*map(F.lit, CONTRACT_LENGTHS)), contract))
    now, then = length(F.col("contract_type")), length(F.col("was.contract_type"))
    kinds = {
        "Longer contract": now > then,
        "Shorter contract": now < then,
        "Lower price": F.col("monthly_charges") < F.col("was.monthly_charges"),
        "Higher price": F.col("monthly_charges") > F.col("was.monthly_charges"),
        "New payment method": F.col("payment_method") != F.col("was.payment_method"),
    }
    applying = F.array_compact(F.array(*[F.when(applies, F.lit(kind)) for kind, applies in kinds.items()]))
    left = (F.col("departure.customer_id") == F.col("customer_id")) & (
        F.col("departure.changed_at") <= F.col("changed_at") + F.expr(f"INTERVAL {days} DAYS")
    )
    return (
        compared.select(
            F.explode(F.when(F.size(applying) > 0, applying).otherwise(F.array(F.lit("No change")))).alias("change_kind"),
            F.coalesce(left, F.lit(False)).alias("left"),
        )
        .groupBy("change_kind")
        .agg(F.count(F.lit(1)).alias("changes"), F.count_if("left").alias("left_90d"))
        .select("change_kind", "changes", "left_90d", pct(F.col("left_90d"), F.col("changes")).alias("churn_rate"))
        .orderBy("change_kind")
    )


def usage_by_plan_in_force(usage: DataFrame, updates: DataFrame, base: DataFrame) -> DataFrame:
    """Usage per month and contract type, under the contract each customer had on the day.

    A change holds for the whole of its day, the day's last change counts, and a ``delete`` leaves no
    contract. Customers without any change have the contract of ``base``; before a customer's first change, and
    for unknown customers, the contract is NULL. Usage and changes are first reduced to one row per customer
    and day, so that a heavy customer has at most as many rows as there are days.
    """
    rows = one_per_delivery(
        usage.where(F.col("activity_date").isNotNull()), ["activity_id", "customer_id", "activity_date", "calls_made", "data_used_gb"]
    )
    days = rows.groupBy("customer_id", F.col("activity_date").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("calls_made").alias("calls"), F.sum("data_used_gb").alias("gb")
    )
    contracts = (
        distinct_changes(updates)
        .groupBy("customer_id", F.to_date("changed_at").alias("day"))
        .agg(F.max_by(F.struct(F.when(F.col("op") == "upsert", F.col("contract_type")).alias("contract_type")), _order_key()).alias("plan"))
    )
    until_day = Window.partitionBy("customer_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    everything = days.unionByName(contracts, allowMissingColumns=True).select(
        "*",
        F.last("plan", ignorenulls=True).over(until_day).alias("in_force"),
        F.max(F.col("plan").isNotNull()).over(Window.partitionBy("customer_id")).alias("has_changes"),
    )
    current = base.where(F.col("customer_id").isNotNull()).select("customer_id", F.col("contract_type").alias("current"))
    contract = F.when(F.col("has_changes"), F.col("in_force.contract_type")).otherwise(F.col("current"))
    return (
        everything.where(F.col("rows").isNotNull())
        .join(current, "customer_id", "left")
        .groupBy(F.trunc("day", "month").alias("usage_month"), contract.alias("contract_type"))
        .agg(
            F.sum("rows").alias("activity_rows"),
            F.countDistinct("customer_id").alias("active_customers"),
            F.coalesce(F.sum("calls"), F.lit(0)).cast("long").alias("total_calls"),
            F.coalesce(F.sum("gb"), F.lit(0)).cast("decimal(25,2)").alias("total_data_gb"),
        )
        .orderBy("usage_month", F.col("contract_type").asc_nulls_last())
    )
