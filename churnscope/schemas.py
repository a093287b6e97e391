"""Declared schemas of the four raw tables and their string length limits.

Parquet enforces neither lengths nor keys, so the loaders check limits on
ingest and the audits in :mod:`churnscope.operators.quality` report key
violations.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
GIGABYTES = T.DecimalType(5, 2)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("married", T.BooleanType()),
        T.StructField("dependents", T.IntegerType()),
        T.StructField("education_level", T.StringType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("tenure_months", T.IntegerType()),
        T.StructField("contract_type", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("monthly_charges", MONEY),
        T.StructField("total_charges", MONEY),
        T.StructField("churned", T.BooleanType()),
        T.StructField("churn_date", T.DateType()),
        T.StructField("churn_reason", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("last_login_date", T.DateType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

USAGE = T.StructType(
    [
        T.StructField("activity_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("activity_date", T.DateType()),
        T.StructField("calls_made", T.IntegerType()),
        T.StructField("data_used_gb", GIGABYTES),
        T.StructField("sms_sent", T.IntegerType()),
        T.StructField("support_tickets", T.IntegerType()),
        T.StructField("payment_delay_days", T.IntegerType()),
        T.StructField("complaints_filed", T.IntegerType()),
    ]
)

BILLING = T.StructType(
    [
        T.StructField("billing_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("billing_month", T.DateType()),
        T.StructField("amount_due", MONEY),
        T.StructField("amount_paid", MONEY),
        T.StructField("payment_status", T.StringType()),
        T.StructField("payment_date", T.DateType()),
    ]
)

CUSTOMER_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("op", T.StringType()),
        T.StructField("contract_type", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("monthly_charges", MONEY),
        T.StructField("tenure_months", T.IntegerType()),
        T.StructField("churned", T.BooleanType()),
        T.StructField("churn_date", T.DateType()),
        T.StructField("churn_reason", T.StringType()),
    ]
)

# Declared character limits of the string columns (VARCHAR(n)); unlisted
# string columns are unbounded text.
CUSTOMER_LIMITS = {
    "customer_id": 50,
    "gender": 10,
    "education_level": 30,
    "occupation": 50,
    "city": 100,
    "state": 50,
    "contract_type": 20,
    "payment_method": 30,
}
USAGE_LIMITS = {"customer_id": 50}
BILLING_LIMITS = {"customer_id": 50, "payment_status": 20}

# Usage measures that default to 0 when the source file lacks the column.
USAGE_MEASURES = (
    "calls_made",
    "data_used_gb",
    "sms_sent",
    "support_tickets",
    "payment_delay_days",
    "complaints_filed",
)

# Columns a change-feed upsert carries for a customer.
UPDATE_COLUMNS = (
    "contract_type",
    "payment_method",
    "monthly_charges",
    "tenure_months",
    "churned",
    "churn_date",
    "churn_reason",
)

CUSTOMER_COLUMNS = tuple(f.name for f in CUSTOMERS.fields)
USAGE_COLUMNS = tuple(f.name for f in USAGE.fields)
BILLING_COLUMNS = tuple(f.name for f in BILLING.fields)
UPDATE_FEED_COLUMNS = tuple(f.name for f in CUSTOMER_UPDATES.fields)
