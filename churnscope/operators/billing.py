"""Billing reports: bills per month and status, and each customer's balance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions import exact_double_mean, normalize_status, pct
from churnscope.functions.rows import one_per_delivery
from churnscope.operators import risk

PAYMENT_STATUSES = ("Paid", "Late", "Partial", "Default")


def _bills(billing: DataFrame) -> DataFrame:
    """Bills once per ``billing_id`` with the status matched ignoring spaces and case."""
    return one_per_delivery(billing).withColumn(
        "status", normalize_status(F.col("payment_status"), PAYMENT_STATUSES)
    )


def _money_sum(col: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("decimal(20,2)")


def billing_status_summary(billing: DataFrame) -> DataFrame:
    """Bills, distinct customers and exact amounts per billing month and normalised status."""
    return (
        _bills(billing)
        .groupBy(F.trunc("billing_month", "month").alias("billing_month"), "status")
        .agg(
            F.count(F.lit(1)).alias("bills"),
            F.countDistinct("customer_id").alias("customers"),
            _money_sum("amount_due").alias("total_due"),
            _money_sum("amount_paid").alias("total_paid"),
        )
        .orderBy(F.col("billing_month").asc_nulls_last(), "status")
    )


def billing_outstanding_balance(billing: DataFrame) -> DataFrame:
    """Per customer: bills, exact amounts due and paid, what is still owed, late and
    defaulted bills, and the mean days from the billing month to payment."""
    days = F.datediff(F.col("payment_date"), F.col("billing_month"))
    return (
        _bills(billing.where(F.col("customer_id").isNotNull()))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("bills"),
            _money_sum("amount_due").alias("total_due"),
            _money_sum("amount_paid").alias("total_paid"),
            F.sum(F.when(F.col("status") == "Late", 1).otherwise(0)).cast("long").alias("late_bills"),
            F.sum(F.when(F.col("status") == "Default", 1).otherwise(0)).cast("long").alias("default_bills"),
            exact_double_mean(F.sum(days), F.count(days)).alias("avg_days_to_pay"),
        )
        .select(
            "customer_id",
            "bills",
            "total_due",
            "total_paid",
            (F.col("total_due") - F.col("total_paid")).cast("decimal(21,2)").alias("outstanding"),
            "late_bills",
            "default_bills",
            "avg_days_to_pay",
        )
    )


def outstanding_by_risk_category(balances: DataFrame, scores: DataFrame) -> DataFrame:
    """Does the rule score see payment trouble? Billing balances summed per risk category.

    ``balances`` is :func:`billing_outstanding_balance`; every scored
    customer counts, with or without bills. Sums are exact.
    """
    b = balances.select("customer_id", "bills", "total_due", "total_paid", "outstanding", "late_bills", "default_bills")
    j = scores.select("customer_id", "risk_category").join(b, "customer_id", "left")
    zero = F.lit(0).cast("long")
    return (
        j.groupBy("risk_category")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count("bills").alias("billed_customers"),
            F.coalesce(F.sum("bills"), zero).cast("long").alias("bills"),
            F.coalesce(F.sum("total_due"), F.lit(0)).cast("decimal(24,2)").alias("total_due"),
            F.coalesce(F.sum("outstanding"), F.lit(0)).cast("decimal(24,2)").alias("outstanding"),
            F.coalesce(F.sum("late_bills"), zero).cast("long").alias("late_bills"),
            F.coalesce(F.sum("default_bills"), zero).cast("long").alias("default_bills"),
        )
        .orderBy("risk_category")
    )


def payment_behavior(billing: DataFrame) -> DataFrame:
    """Per customer: how bills get paid, as exact shares of the customer's bills.

    ``paid_share``, ``late_share``, ``partial_share`` and ``default_share``
    are rates (2 places) of bills with each normalised status; the mean and
    longest days from billing month to payment cover bills with both dates.
    Inputs for retention calls and for models that want payment history.
    """
    days = F.datediff(F.col("payment_date"), F.col("billing_month"))

    def share(status: str) -> Column:
        return F.sum(F.when(F.col("status") == status, 1).otherwise(0)).cast("long")

    per = (
        _bills(billing.where(F.col("customer_id").isNotNull()))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("bills"),
            *[share(s).alias(f"n_{s.lower()}") for s in PAYMENT_STATUSES],
            exact_double_mean(F.sum(days), F.count(days)).alias("avg_days_to_pay"),
            F.max(days).alias("max_days_to_pay"),
        )
    )
    return per.select(
        "customer_id",
        "bills",
        *[pct(F.col(f"n_{s.lower()}"), F.col("bills")).alias(f"{s.lower()}_share") for s in PAYMENT_STATUSES],
        "avg_days_to_pay",
        "max_days_to_pay",
    )


def monthly_revenue_movement(billing: DataFrame) -> DataFrame:
    """Why did billed revenue change? Each calendar month's opening and closing revenue and what lies between.

    Customers are new (never billed before), returned (billed earlier, but not in the month before), billed more
    or less than in the month before, or lost (billed in the month before only). Bills are first summed per
    customer and month, so windows hold one row per month of a customer; each customer-month is then
    booked in its own month and, if the customer isn't billed in the next one, as lost there.
    Opening + new + returned + expansion - contraction - lost is exactly closing.
    """
    bills = one_per_delivery(billing.where(F.col("customer_id").isNotNull() & F.col("billing_month").isNotNull()))
    monthly = bills.groupBy("customer_id", F.trunc("billing_month", "month").alias("month")).agg(_money_sum("amount_due").alias("revenue"))
    own = Window.partitionBy("customer_id").orderBy("month")
    around = monthly.select(
        "month",
        "revenue",
        F.lag("month").over(own).alias("earlier"),
        F.lag("revenue").over(own).alias("earlier_revenue"),
        F.lead("month").over(own).alias("later"),
    )
    stayed = F.col("earlier") == F.add_months("month", -1)
    change = F.col("revenue") - F.col("earlier_revenue")
    following = F.add_months("month", 1)
    entry = {
        "new_revenue": F.when(F.col("earlier").isNull(), F.col("revenue")),
        "returned_revenue": F.when(~stayed, F.col("revenue")),
        "expansion": F.when(stayed & (change > 0), change),
        "contraction": F.when(stayed & (change < 0), -change),
        "closing_revenue": F.col("revenue"),
        "customers": F.lit(1),
    }
    booked = around.select(F.col("month").alias("billing_month"), *[v.alias(k) for k, v in entry.items()])
    lost = around.where(F.col("later").isNull() | (F.col("later") != following)).select(
        following.alias("billing_month"), F.col("revenue").alias("lost_revenue"), F.lit(1).alias("lost_customers")
    )
    money = [*list(entry)[:-1], "lost_revenue"]
    sums = (
        booked.unionByName(lost, allowMissingColumns=True)
        .groupBy("billing_month")
        .agg(*[F.sum(c).alias(c) for c in (*money, "customers", "lost_customers")])
    )
    # One row per month from here on; the months without any bill are filled in.
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("billing_month"))
    order = Window.orderBy("billing_month")
    zero = F.lit(0)
    filled = calendar.join(sums, "billing_month", "left").select(
        "billing_month",
        *[F.coalesce(c, zero).cast("decimal(20,2)").alias(c) for c in money],
        *[F.coalesce(c, zero).cast("long").alias(c) for c in ("customers", "lost_customers")],
    )
    return filled.select(
        "billing_month",
        F.coalesce(F.lag("closing_revenue").over(order), zero).cast("decimal(20,2)").alias("opening_revenue"),
        *["new_revenue", "returned_revenue", "expansion", "contraction", "lost_revenue", "closing_revenue"],
        F.coalesce(F.lag("customers").over(order), zero).cast("long").alias("opening_customers"),
        "lost_customers",
    ).orderBy("billing_month")


#: Weight of the payment history in the risk score, in hundredths.
PAYMENT_HISTORY_WEIGHT = 10


def payment_risk_factor(scores: DataFrame, billing: DataFrame) -> DataFrame:
    """The risk scores with payment history as an eighth factor, from the shares of defaulted and late bills.

    A customer without bills has shares of 0. The factor is 10 if more than a quarter of the bills defaulted, 6 if any did or
    more than half were late, 3 if any was late, else 0. It only adds to the weighted sum, so no score falls.
    """
    of_status = lambda status: F.count_if(F.col("status") == status)
    bills = (
        _bills(billing.where(F.col("customer_id").isNotNull()).select("billing_id", "customer_id", "payment_status"))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("bills"), of_status("Default").alias("defaulted"), of_status("Late").alias("late"))
    )
    joined = scores.join(bills, "customer_id", "left").fillna(0, ["bills", "defaulted", "late"])
    bills, defaulted, late = F.col("bills"), F.col("defaulted"), F.col("late")
    factor = (
        F.when(4 * defaulted > bills, 10).when((defaulted > 0) | (2 * late > bills), 6).when(late > 0, 3).otherwise(0).cast("int")
    )
    share = lambda part: F.coalesce(exact_double_mean(part, bills), F.lit(0.0))
    with_factor = joined.withColumns(
        {"default_share": share(defaulted), "late_share": share(late), "risk_payment_history_factor": factor}
    )
    weights = {**risk.WEIGHTS, "risk_payment_history_factor": PAYMENT_HISTORY_WEIGHT}
    added = ("default_share", "late_share", "risk_payment_history_factor")
    at = risk.SCORE_COLUMNS.index("previously_churned")
    return risk.add_risk_category(risk.risk_score(with_factor, weights)).select(
        *risk.SCORE_COLUMNS[:at], *added, *risk.SCORE_COLUMNS[at:]
    )


def billing_reconciliation(customers: DataFrame, base: DataFrame, billing: DataFrame) -> DataFrame:
    """Bills that don't fit the subscriptions: customer-months with a finding, and the money involved.

    Subscribers of ``base`` with a price are expected to be billed it in every calendar month from signup to departure,
    within the months that were billed at all. Findings are ``Not billed``, ``Not subscribed``, ``Below price`` and
    ``Above price``, and ``Unknown customer`` for bills of ids that ``customers`` lacks (all without an id as one row a
    month). Bills of known customers whose subscription isn't clear are left out.
    """
    month = lambda c: F.trunc(c, "month")
    billed = (
        one_per_delivery(billing.where(F.col("billing_month").isNotNull()), ["billing_id", "customer_id", "billing_month", "amount_due"])
        .groupBy("customer_id", month("billing_month").alias("billing_month"))
        .agg(_money_sum("amount_due").alias("billed"))
    )
    first, last = billed.agg(F.min("billing_month")).scalar(), billed.agg(F.max("billing_month")).scalar()
    left = F.col("churned") == F.lit(True)
    judged = base.where(
        F.col("customer_id").isNotNull()
        & F.col("signup_date").isNotNull()
        & (F.col("monthly_charges") > 0)
        & ((F.col("churned") == F.lit(False)) | (left & F.col("churn_date").isNotNull()))
    )
    subscribed = judged.select(
        "customer_id",
        F.col("monthly_charges").alias("expected"),
        F.greatest(first, month("signup_date")).alias("since"),
        F.least(last, F.when(left, month("churn_date"))).alias("until"),
    ).where("since <= until")
    expected = subscribed.select(
        "customer_id", "expected", F.explode(F.sequence("since", "until", F.expr("INTERVAL 1 MONTH"))).alias("billing_month")
    )
    # Whether an id is known, and whether its subscription is clear.
    ids = customers.where(F.col("customer_id").isNotNull()).select("customer_id", F.lit(False).alias("clear"))
    known = ids.union(judged.select("customer_id", F.lit(True))).groupBy("customer_id").agg(F.max("clear").alias("clear"))
    both = billed.join(expected, ["customer_id", "billing_month"], "full").join(known, "customer_id", "left")
    price, bill = F.col("expected"), F.col("billed")
    finding = (
        F.when(F.col("clear").isNull(), "Unknown customer")
        .when(price.isNull(), F.when(F.col("clear"), "Not subscribed"))
        .when(bill.isNull(), "Not billed")
        .when(bill < price, "Below price")
        .when(bill > price, "Above price")
    )
    amounts = F.coalesce(price, F.lit(0)).cast("decimal(10,2)"), F.coalesce(bill, F.lit(0)).cast("decimal(20,2)")
    return both.where(finding.isNotNull()).select(
        "customer_id",
        "billing_month",
        finding.alias("finding"),
        amounts[0].alias("expected"),
        amounts[1].alias("billed"),
        (amounts[1] - amounts[0]).cast("decimal(21,2)").alias("difference"),
    )
