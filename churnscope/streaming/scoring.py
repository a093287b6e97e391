"""Risk scores kept current from the usage stream, and first-time Critical alerts.

Each micro-batch stores what its new rows add to the usage of the customers it
touched, sums that up for these customers, re-scores them against the cleaned
customer table, and writes their rows as that batch's version of the score
table. Rows delivered before are recognised by what is stored (see
:func:`churnscope.streaming.common.append_new`), so no streaming state is kept.
The initial version scores every customer with no usage, so customers that
never appear in the stream keep a score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope import schemas
from churnscope.functions import exact_double_mean
from churnscope.functions.rows import dealt_out
from churnscope.operators import risk
from churnscope.streaming.common import BATCH_COLUMN, append_new, create_appended, read_latest, read_stream, run, write_version
from churnscope.streaming.usage import id_range

SCORES = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("tenure_months", T.IntegerType()),
        T.StructField("contract_type", T.StringType()),
        T.StructField("monthly_charges", schemas.MONEY),
        *[T.StructField(f, T.IntegerType()) for f in risk.FACTORS],
        T.StructField("previously_churned", T.BooleanType()),
        T.StructField("final_risk_score", T.IntegerType()),
        T.StructField("risk_category", T.StringType()),
    ]
)
ALERTS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("final_risk_score", T.IntegerType()),
        T.StructField("risk_category", T.StringType()),
        T.StructField("alerted_in_batch", T.LongType()),
    ]
)
INITIAL_VERSION = -1

#: Measures whose means are features, kept as sums and counts so that they can be added up.
MEANS = {"calls_made": "avg_calls", "data_used_gb": "avg_data_usage", "sms_sent": "avg_sms", "payment_delay_days": "avg_payment_delay"}


def _additions(rows: DataFrame) -> DataFrame:
    """What stored usage rows add to each customer's features.

    Rows are first summed up by customer and day, so that an account with very many rows spreads over the tasks.
    """
    size, day = rows.count(), ["customer_id", "activity_date"]
    daily = dealt_out(rows, size, *day).groupBy(*day).agg(
        F.count(F.lit(1)).alias("total_activities"),
        *[F.sum(m).alias(f"{m}_sum") for m in MEANS],
        *[F.count(m).alias(f"{m}_count") for m in MEANS],
        F.sum("support_tickets").alias("total_support_tickets"),
        F.sum("complaints_filed").alias("total_complaints"),
    )
    return dealt_out(daily, size, "customer_id").groupBy("customer_id").agg(
        *[F.sum(f.name).cast(f.dataType).alias(f.name) for f in daily.schema if f.name not in day],
        F.max("activity_date").alias("last_activity_date"),
    )


def _features(additions: DataFrame) -> DataFrame:
    """The usage features of :func:`churnscope.operators.risk.usage_features` from all that was added."""
    return additions.groupBy("customer_id").agg(
        *[F.sum(c).alias(c) for c in ("total_activities", "total_support_tickets", "total_complaints")],
        *[exact_double_mean(F.sum(f"{m}_sum"), F.sum(f"{m}_count")).alias(mean) for m, mean in MEANS.items()],
        F.max("last_activity_date").alias("last_activity_date"),
    )


def _empty_features(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [],
        "customer_id string, total_activities long, avg_calls double, avg_data_usage double, avg_sms double, "
        "total_support_tickets long, avg_payment_delay double, total_complaints long, last_activity_date date",
    )


def _new_alerts(scored: DataFrame, alerts_path: str, batch_id: int, first: bool) -> DataFrame:
    critical = scored.where(F.col("risk_category") == "Critical").select(
        "customer_id", "final_risk_score", "risk_category", F.lit(batch_id).cast("long").alias("alerted_in_batch")
    )
    if first:
        return critical
    earlier = (
        scored.sparkSession.read.schema(T.StructType([*ALERTS.fields, T.StructField(BATCH_COLUMN, T.LongType())]))
        .parquet(alerts_path)
        .where(F.col(BATCH_COLUMN) < batch_id)
        .select("customer_id")
    )
    return critical.join(earlier, "customer_id", "left_anti")


def refresh_scores(
    spark: SparkSession,
    base: DataFrame,
    landing_dir: str,
    table: str,
    checkpoint: str,
    as_of: dt.date,
    file_glob: str = "*.parquet",
    alerts: str | None = None,
    max_files_per_trigger: int | None = None,
    continuous: str | None = None,
) -> DataFrame:
    """Keeps ``table`` equal to the batch score table over all usage seen so far.

    ``base`` should be a stored (read-back) cleaned customer table so each
    micro-batch joins files rather than re-running the cleaning. With
    ``alerts`` set, customers whose score first reaches Critical are appended
    there once each.
    """
    initial = risk.score_behavior(risk.behavior_from_features(base, _empty_features(spark)), as_of)
    write_version(initial, table, INITIAL_VERSION)
    if alerts:
        write_version(_new_alerts(initial, alerts, INITIAL_VERSION, True), alerts, INITIAL_VERSION)

    stream = read_stream(spark, landing_dir, schemas.USAGE, file_glob, max_files_per_trigger).where(
        F.col("customer_id").isNotNull() & (F.col("activity_date") >= risk.lookback_start(as_of))
    )
    rows, additions = f"{table}-rows", f"{table}-additions"
    create_appended(spark, rows, stream.schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = append_new(batch, batch_id, rows, ["activity_id"], id_range())
        write_version(_additions(new), additions, batch_id)
        stored = spark.read.parquet(additions).where(F.col(BATCH_COLUMN) <= batch_id)
        touched = stored.where(F.col(BATCH_COLUMN) == batch_id).select("customer_id")
        touched = dealt_out(touched, touched.count(), "customer_id")
        features = _features(stored.join(touched, "customer_id", "left_semi"))
        scored = risk.score_behavior(risk.behavior_from_features(base, features, "inner"), as_of)
        write_version(scored, table, batch_id)
        if alerts:
            # Alerts read the version just written, so the scores are computed once.
            written = spark.read.schema(SCORES).parquet(f"{table}/{BATCH_COLUMN}={batch_id}")
            write_version(_new_alerts(written, alerts, batch_id, False), alerts, batch_id)

    run(stream.writeStream.foreachBatch(handle), checkpoint, continuous)
    return read_latest(spark, table, SCORES, ["customer_id"]).select(*risk.SCORE_COLUMNS)


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """Every alert raised so far, one per customer."""
    return spark.read.schema(ALERTS).parquet(alerts).select(*ALERTS.fieldNames())
