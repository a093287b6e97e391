"""Seeded mock customers and usage, identical at any partition count.

A usage row's values are hashes of the seed, the customer's id, the number of
the row and the column, read as uniform draws: they are independent of each
other, and of which other customers there are. Only the unique activity id
follows from the customer's rank in id order.

Mock customers have no given id to start from. Their draws come from a
Kronecker (additive recurrence) sequence over the row number: dimension ``d``
uses the fractional part of ``offset_d + k * alpha_d``, with ``alpha_d`` the
fractional part of the square root of a prime and ``offset_d`` derived from
the seed, so means and frequencies of small tables are close to the expected.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal, localcontext

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope import schemas

def _primes(count: int) -> list[int]:
    """The first ``count`` primes; prime ``d`` drives draw dimension ``d``."""
    found: list[int] = []
    n = 2
    while len(found) < count:
        if all(n % p for p in found if p * p <= n):
            found.append(n)
        n += 1
    return found


# Distribution of one mock usage row: days back, value ranges and the
# probability that the occasional measures are non-zero.
DAYS_BACK = 90
CALLS_MAX = 200
DATA_GB_MAX = 50
SMS_MAX = 500
TICKETS = (0.10, 5)
DELAY = (0.15, 30)
COMPLAINTS = (0.05, 3)


def _alpha(prime: int) -> Decimal:
    with localcontext(prec=40):
        root = Decimal(prime).sqrt()
        return (root - int(root)).quantize(Decimal("1e-18"))


def _offset(seed: int, name: str) -> Decimal:
    digest = hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()
    return (Decimal(int(digest[:15], 16)) / Decimal(16**15)).quantize(Decimal("1e-18"))


def _draw(g: Column, seed: int, name: str, dimensions: tuple[str, ...]) -> Column:
    prime = _primes(len(dimensions))[dimensions.index(name)]
    x = F.lit(_offset(seed, name)).cast("decimal(20,18)") + g.cast("decimal(20,0)") * F.lit(_alpha(prime)).cast(
        "decimal(20,18)"
    )
    return x - F.floor(x)


def customer_ranks(customers: DataFrame) -> DataFrame:
    """Distinct non-NULL customer ids with their 0-based rank in id order.

    The range-partitioned, sorted ids are checkpointed (to the session's
    checkpoint folder) so partition numbers are fixed; each partition's offset
    is the count of all earlier partitions, a table of one row per partition.
    """
    ids = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    frozen = (
        ids.repartitionByRange("customer_id")
        .sortWithinPartitions("customer_id")
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    sizes = frozen.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("part").orderBy("customer_id")
    return frozen.join(F.broadcast(offsets), "part").select(
        "customer_id", (F.col("offset") + F.row_number().over(within) - 1).cast("long").alias("rank")
    )


def generate_usage(customers: DataFrame, as_of: dt.date, per_customer: int = 3, seed: int = 42) -> DataFrame:
    """``per_customer`` usage rows for every distinct non-NULL customer id, churned or not."""
    rows = customer_ranks(customers).select(
        "customer_id", "rank", F.explode(F.sequence(F.lit(1), F.lit(per_customer))).alias("row")
    )

    def u(name: str) -> Column:
        digest = F.xxhash64(F.lit(seed), F.lit(name), F.col("row"), F.col("customer_id"))
        return F.shiftrightunsigned(digest, 11).cast("double") / float(1 << 53)

    def scaled(name: str, top: int) -> Column:
        return F.round(u(name) * top, 0).cast("int")

    def occasional(flag: str, name: str, spec: tuple[float, int]) -> Column:
        p, top = spec
        return F.when(u(flag) < p, scaled(name, top)).otherwise(F.lit(0))

    return rows.select(
        (F.col("rank") * per_customer + F.col("row")).cast("long").alias("activity_id"),
        "customer_id",
        F.date_sub(F.lit(as_of), F.floor(u("activity_date") * DAYS_BACK).cast("int")).alias("activity_date"),
        scaled("calls_made", CALLS_MAX).alias("calls_made"),
        F.round(u("data_used_gb") * DATA_GB_MAX, 2).cast(schemas.GIGABYTES).alias("data_used_gb"),
        scaled("sms_sent", SMS_MAX).alias("sms_sent"),
        occasional("support_tickets_flag", "support_tickets", TICKETS).alias("support_tickets"),
        occasional("payment_delay_flag", "payment_delay_days", DELAY).alias("payment_delay_days"),
        occasional("complaints_flag", "complaints_filed", COMPLAINTS).alias("complaints_filed"),
    )


# Attribute vocabularies of mock customers, each drawn uniformly.
GENDERS = ("Male", "Female")
EDUCATION_LEVELS = ("High School", "Bachelor", "Master", "PhD", "Associate")
OCCUPATIONS = ("Engineer", "Teacher", "Doctor", "Business Owner", "Retired", "Student")
CITIES = ("New York", "Los Angeles", "Chicago", "Houston", "Phoenix", "Philadelphia", "San Antonio", "San Diego", "Dallas", "Austin")
STATES = ("CA", "TX", "NY", "FL", "IL", "PA", "OH", "GA", "NC", "MI")
CONTRACTS = ("Monthly", "1 Year", "2 Year")
PAYMENT_METHODS = ("Credit Card", "Bank Transfer", "PayPal", "Cash")
# Reasons given to churned mock customers.
CHURN_REASONS = (
    "Price too high",
    "Poor customer service",
    "Competitor offer",
    "Network issues",
    "Moving to new area",
    "No longer need service",
    "Unknown",
)
CHURN_PROBABILITY = 0.265

CUSTOMER_DIMENSIONS = (
    "gender",
    "age",
    "married",
    "dependents",
    "education_level",
    "occupation",
    "city",
    "state",
    "tenure_months",
    "contract_type",
    "payment_method",
    "monthly_charges",
    "total_charges_price",
    "total_charges_factor",
    "churned",
    "signup_months_back",
    "last_login_days_back",
    "churn_reason",
)


def _pick(u: Column, values: tuple[str, ...]) -> Column:
    index = F.least(F.floor(u * len(values)).cast("int") + 1, F.lit(len(values)))
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def generate_customers(
    spark, as_of: dt.date, n: int = 50000, seed: int = 42, id_digits: int = 9, partitions: int | None = None
) -> DataFrame:
    """``n`` mock customers with independently drawn attributes and no churn details yet.

    Ids are ``CUST`` and ``id_digits`` zero-padded digits of 1..n. Row ``k``'s
    values depend only on ``seed``, ``k`` and the column, so the table is the
    same at any partition count; ``spark.range`` spreads the rows over
    ``partitions`` tasks.
    """
    k = F.col("id")

    def u(name: str) -> Column:
        return _draw(k, seed, name, CUSTOMER_DIMENSIONS)

    def money(x: Column) -> Column:
        return F.round(x, 2)

    price = money(u("total_charges_price") * 100 + 20)
    factor = money(u("total_charges_factor") * 50)
    rows = spark.range(1, n + 1, numPartitions=partitions) if partitions else spark.range(1, n + 1)
    created = dt.datetime.combine(as_of, dt.time())
    out = rows.select(
        F.concat(F.lit("CUST"), F.lpad(k.cast("string"), id_digits, "0")).alias("customer_id"),
        _pick(u("gender"), GENDERS).alias("gender"),
        F.round(u("age") * 50 + 18, 0).cast("int").alias("age"),
        (u("married") < F.lit(Decimal("0.6"))).alias("married"),
        F.round(u("dependents") * 3, 0).cast("int").alias("dependents"),
        _pick(u("education_level"), EDUCATION_LEVELS).alias("education_level"),
        _pick(u("occupation"), OCCUPATIONS).alias("occupation"),
        _pick(u("city"), CITIES).alias("city"),
        _pick(u("state"), STATES).alias("state"),
        F.round(u("tenure_months") * 72, 0).cast("int").alias("tenure_months"),
        _pick(u("contract_type"), CONTRACTS).alias("contract_type"),
        _pick(u("payment_method"), PAYMENT_METHODS).alias("payment_method"),
        money(u("monthly_charges") * 100 + 20).cast(schemas.MONEY).alias("monthly_charges"),
        money(price * factor).cast(schemas.MONEY).alias("total_charges"),
        (u("churned") < F.lit(Decimal(str(CHURN_PROBABILITY)))).alias("churned"),
        F.lit(None).cast("date").alias("churn_date"),
        F.lit(None).cast("string").alias("churn_reason"),
        F.add_months(F.lit(as_of), -F.round(u("signup_months_back") * 72, 0).cast("int")).alias("signup_date"),
        F.date_sub(F.lit(as_of), F.round(u("last_login_days_back") * 30, 0).cast("int")).alias("last_login_date"),
        F.lit(created.isoformat(sep=" ")).cast("timestamp_ntz").alias("created_at"),
    )
    return out


def assign_churn_details(customers: DataFrame, seed: int = 42) -> DataFrame:
    """Churned rows get a churn date (signup plus tenure months) and one of the mock reasons.

    The reason is drawn from the customer's id hash with ``seed``, so it does
    not depend on row order or partitioning; other rows are unchanged.
    """
    digest = F.xxhash64(F.lit(seed), F.lit("churn_reason"), F.col("customer_id"))
    u = F.pmod(digest, F.lit(1 << 30)).cast("double") / float(1 << 30)
    churned = F.col("churned") == F.lit(True)
    cols = []
    for c in customers.columns:
        if c == "churn_date":
            cols.append(F.when(churned, F.add_months("signup_date", F.col("tenure_months"))).otherwise(F.col(c)).alias(c))
        elif c == "churn_reason":
            cols.append(F.when(churned, _pick(u, CHURN_REASONS)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return customers.select(*cols)
