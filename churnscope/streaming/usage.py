"""Streaming jobs over arriving usage summaries.

A repeated delivery is recognised by what earlier micro-batches stored (see
:func:`churnscope.streaming.common.append_new`), so these jobs keep no
streaming state, and no row is dropped for lateness. Running totals are kept
as one small partial total per micro-batch and key, added up when read. Only
:func:`windowed_usage` trades completeness for closed windows, with a
watermark that bounds its state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope import schemas
from churnscope.sources.loaders import conform_usage
from churnscope.streaming.common import append_new, create_appended, read_stream, run, write_version

CUSTOMER_DAY = T.StructType([T.StructField("customer_id", T.StringType()), T.StructField("activity_date", T.DateType())])


def _present(spark: SparkSession, landing_dir: str, file_glob: str) -> set[str]:
    """Columns the landed files carry; all declared columns while nothing has landed yet."""
    from pyspark.errors import AnalysisException

    try:
        return set(spark.read.option("pathGlobFilter", file_glob).parquet(landing_dir).columns)
    except AnalysisException:
        return set(schemas.USAGE_COLUMNS)


# Activity ids per stored id range; a micro-batch re-reads only the ranges its ids fall in.
ID_BUCKET_WIDTH = 10_000_000


def id_range(width: int = ID_BUCKET_WIDTH) -> Column:
    """The stored range of an activity id."""
    return F.floor(F.col("activity_id") / width)


def _month(day: str) -> Column:
    return F.year(day) * 12 + F.month(day)


def ingest_usage(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    continuous: str | None = None,
    id_bucket_width: int = ID_BUCKET_WIDTH,
) -> DataFrame:
    """Appends arriving usage rows to ``table`` exactly once per ``activity_id``.

    A restart neither loses nor repeats rows, and the work per batch is
    bounded by the batch and the id ranges it touches. A measure column
    missing from the files present when the job starts is 0 in every row;
    files landing later are expected to carry the same columns.
    """
    present = _present(spark, landing_dir, file_glob)
    stream = conform_usage(read_stream(spark, landing_dir, schemas.USAGE, file_glob, max_files_per_trigger), present)
    create_appended(spark, table, schemas.USAGE)

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new(batch.select(*schemas.USAGE_COLUMNS), batch_id, table, ["activity_id"], id_range(id_bucket_width))

    run(stream.writeStream.foreachBatch(handle), checkpoint, continuous)
    return read_ingested(spark, table)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The usage table written by :func:`ingest_usage`, with its nine columns."""
    return spark.read.schema(schemas.USAGE).parquet(table).select(*schemas.USAGE_COLUMNS)


def daily_usage_totals(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    continuous: str | None = None,
) -> DataFrame:
    """Per-day totals kept current as rows arrive, late ones updating their own day.

    Each micro-batch stores its new rows and its new (day, customer) pairs
    and writes what they add to each day; reading adds that up. Distinct
    customers are exact, as a pair is new only once.
    """
    measures = ["activity_id", "activity_date", "calls_made", "sms_sent", "data_used_gb"]
    stream = read_stream(spark, landing_dir, schemas.USAGE, file_glob, max_files_per_trigger).where("activity_date IS NOT NULL")
    create_appended(spark, f"{table}/rows", stream.select(*measures).schema)
    create_appended(spark, f"{table}/days", CUSTOMER_DAY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = append_new(batch.select(*measures), batch_id, f"{table}/rows", ["activity_id"], id_range())
        sums = rows.groupBy("activity_date").agg(
            F.count(F.lit(1)).alias("activity_rows"),
            F.sum("calls_made").alias("total_calls"),
            F.sum("sms_sent").alias("total_sms"),
            F.sum("data_used_gb").cast("decimal(25,2)").alias("total_data_gb"),
        )
        customers = _new_days(batch, batch_id, f"{table}/days").groupBy("activity_date").agg(
            F.count(F.lit(1)).alias("active_customers")
        )
        write_version(sums.join(customers, "activity_date", "full"), f"{table}/totals", batch_id)

    run(stream.writeStream.foreachBatch(handle), checkpoint, continuous)

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    return spark.read.parquet(f"{table}/totals").groupBy("activity_date").agg(
        *[total(c).cast("long").alias(c) for c in ("activity_rows", "active_customers", "total_calls", "total_sms")],
        total("total_data_gb").cast("decimal(25,2)").alias("total_data_gb"),
    )


def _new_days(batch: DataFrame, batch_id: int, table: str) -> DataFrame:
    """The (customer, activity day) pairs of a micro-batch that no earlier one had, added to ``table``."""
    days = batch.where("customer_id IS NOT NULL AND activity_date IS NOT NULL").select(*CUSTOMER_DAY.fieldNames())
    # An account may have very many rows on a day; distinct() collapses them before they are shuffled.
    return append_new(days.distinct(), batch_id, table, CUSTOMER_DAY.fieldNames(), _month("activity_date"))


def customer_activity_state(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    continuous: str | None = None,
) -> DataFrame:
    """Per-customer first and last activity, rows, tickets and complaints, kept current.

    Each micro-batch writes what its new rows add for the customers it
    touched; reading combines that, so a late row with an earlier date cannot
    move ``last_activity_date`` back.
    """
    measures = ["activity_id", "customer_id", "activity_date", "support_tickets", "complaints_filed"]
    stream = read_stream(spark, landing_dir, schemas.USAGE, file_glob, max_files_per_trigger)
    create_appended(spark, f"{table}/rows", stream.select(*measures).schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = batch.where("customer_id IS NOT NULL").select(*measures)
        added = append_new(known, batch_id, f"{table}/rows", ["activity_id"], id_range())
        changes = added.groupBy("customer_id").agg(
            F.min("activity_date").alias("first_activity_date"),
            F.max("activity_date").alias("last_activity_date"),
            F.count(F.lit(1)).alias("activity_rows"),
            F.coalesce(F.sum("support_tickets"), F.lit(0)).alias("total_support_tickets"),
            F.coalesce(F.sum("complaints_filed"), F.lit(0)).alias("total_complaints"),
        )
        write_version(changes, f"{table}/changes", batch_id)

    run(stream.writeStream.foreachBatch(handle), checkpoint, continuous)
    return spark.read.parquet(f"{table}/changes").groupBy("customer_id").agg(
        F.min("first_activity_date").alias("first_activity_date"),
        F.max("last_activity_date").alias("last_activity_date"),
        *[F.sum(c).alias(c) for c in ("activity_rows", "total_support_tickets", "total_complaints")],
    )


def customer_days(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    continuous: str | None = None,
) -> DataFrame:
    """Appends each distinct (customer, activity day) once to ``table``."""
    create_appended(spark, table, CUSTOMER_DAY)
    stream = read_stream(spark, landing_dir, schemas.USAGE, file_glob, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _new_days(batch, batch_id, table)

    run(stream.writeStream.foreachBatch(handle), checkpoint, continuous)
    return spark.read.schema(CUSTOMER_DAY).parquet(table)


def inactivity_gaps(days: DataFrame, min_gap_days: int = 30) -> DataFrame:
    """Stretches longer than ``min_gap_days`` between a customer's consecutive activity days.

    ``days`` holds distinct (customer, day) pairs, at most one per calendar
    day per customer, so the per-customer window stays small even for a
    fleet account. A late day that fills a gap removes it.
    """
    from pyspark.sql import Window

    order = Window.partitionBy("customer_id").orderBy("activity_date")
    with_prev = days.select("customer_id", "activity_date", F.lag("activity_date").over(order).alias("prev"))
    gap = F.datediff("activity_date", "prev")
    return with_prev.where(gap > min_gap_days).select(
        "customer_id",
        F.col("prev").alias("gap_start"),
        F.col("activity_date").alias("gap_end"),
        gap.cast("int").alias("gap_days"),
    )


def windowed_usage(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    lateness: str = "7 days",
    window: str = "1 day",
    max_files_per_trigger: int | None = None,
    continuous: str | None = None,
) -> DataFrame:
    """Daily usage windows closed by a watermark ``lateness`` behind the latest activity date.

    A window is written once, when the watermark passes its end; rows for a
    window that is already closed are dropped, and repeated deliveries are
    removed while their window is open. State stays bounded by ``lateness``.
    Repeats are keyed on ``(activity_id, event_time)`` rather than removed
    "within watermark", whose delayed output watermark would keep windows
    open for a second ``lateness``. As with any chain of stateful operators,
    the aggregation filters late rows against the previous micro-batch's
    watermark, so a row is dropped once a full micro-batch has passed since
    its window closed.
    """
    rows = (
        read_stream(spark, landing_dir, schemas.USAGE, file_glob, max_files_per_trigger)
        .where(F.col("activity_date").isNotNull())
        # The UTC midnight of the activity day, an instant whatever the session zone.
        .withColumn("event_time", F.timestamp_seconds(F.unix_date("activity_date").cast("long") * 86400))
        .withWatermark("event_time", lateness)
        # Copies are identical rows, so keying on the event time as well is exact,
        # and the watermark evicts the key once its day is closed.
        .dropDuplicates(["activity_id", "event_time"])
    )
    windows = rows.groupBy(F.window("event_time", window).alias("w")).agg(
        F.count(F.lit(1)).alias("activity_rows"),
        F.sum("calls_made").cast("long").alias("total_calls"),
        F.sum("sms_sent").cast("long").alias("total_sms"),
        F.sum("data_used_gb").cast("decimal(25,2)").alias("total_data_gb"),
    )
    out = windows.select(
        F.date_from_unix_date(F.floor(F.unix_seconds("w.start") / 86400).cast("int")).alias("window_start"),
        F.date_from_unix_date(F.floor(F.unix_seconds("w.end") / 86400).cast("int")).alias("window_end"),
        "activity_rows",
        "total_calls",
        "total_sms",
        "total_data_gb",
    )
    run(out.writeStream.outputMode("append").format("parquet").option("path", table), checkpoint, continuous)
    return spark.read.parquet(table)
