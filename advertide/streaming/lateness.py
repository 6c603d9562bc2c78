"""Measure the late data the streaming counter drops, and backfill it from the detail table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.times import MINUTE, to_period_index, add_micros, to_utc_date
from advertide.operators.counters import COUNTER_SCHEMA, total_counter
from advertide.operators.messages import drop_nulls, parse_records
from advertide.sinks import ForeachBatchSink
from advertide.sinks.files import ParquetTable
from advertide.sinks.messages import MessageStore, counter_input
from advertide.sinks.reports import write_report
from advertide.sinks.versioned import VersionedTable
from advertide.sources.deliveries import split_into_daily_deliveries
from advertide.sources.tables import RECORD_KEY, read_records
from advertide.streaming.analysis import Analysis
from advertide.streaming.runner import STRICT_LATENESS_SETTINGS, replay_job
from advertide.workspace import resolve_job_folder, staged


def count_late_records_per_day(messages: DataFrame) -> DataFrame:
    """Count all ``records`` and dropped ``late_records`` for each daily ``delivery``.

    Spark's dropped-rows metric cannot be used because it counts partial aggregates. A one-minute
    window is closed once an earlier delivery contains an event at least two windows after it.
    """
    minute = to_period_index(F.col("event_time"), MINUTE).alias("minute")
    counts = messages.groupBy(
        to_utc_date(F.col("msg_time")).alias("delivery"), minute
    ).count()
    preceding_days = Window.orderBy("delivery").rowsBetween(
        Window.unboundedPreceding, -1
    )
    daily_max = counts.groupBy("delivery").agg(F.max("minute").alias("latest"))
    prior_max = daily_max.withColumn("reached", F.max("latest").over(preceding_days))
    is_late = F.col("minute") + 2 <= F.col("reached")
    by_delivery = counts.join(prior_max, "delivery").groupBy("delivery")
    return by_delivery.agg(
        F.sum("count").alias("records"),
        F.sum(F.when(is_late, F.col("count")).otherwise(0)).alias("late_records"),
    )


def get_total_counter_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return an updatable total counter table with one row per minute, partitioned by day."""
    return VersionedTable(
        spark, f"{folder}/total_counter", f"{COUNTER_SCHEMA}, day date", ["day"]
    )


def find_count_mismatches(counter: DataFrame, store: MessageStore) -> DataFrame:
    """Return the closed windows whose stored count differs from their detail row count.

    Late records cause an undercount. A higher stored count is legitimate, because records without
    text are counted but never written to the detail table.
    """
    spark = counter.sparkSession
    detail = store.detail(spark).select(F.col("createddatetimeutc").alias("event_time"))
    detail_counts = total_counter(detail).withColumnRenamed("count", "detail_count")
    stored_counts = counter.withColumnRenamed("count", "stored_count")
    watermark = counter_input(store.read(spark)).select(
        add_micros(F.max("event_time"), -MINUTE)
    )
    joined = stored_counts.join(detail_counts, ["start", "end"], "full").fillna(0)
    return joined.filter(F.col("end") <= watermark.scalar()).filter(
        "stored_count != detail_count"
    )


def upsert_max_counts(table: VersionedTable, counts: DataFrame, label: str) -> None:
    """Upsert ``counts``, keeping the greater of the stored and new count for each minute.

    The upsert is idempotent, so a stream can also use it to write its closed windows.
    """
    updates = staged(counts.withColumn("day", to_utc_date(counts.start)))
    if days := [day for (day,) in updates.select("day").distinct().collect()]:
        by_minute = table.read(days).unionByName(updates).groupBy("day", "start", "end")
        table.replace_days(by_minute.agg(F.max("count").alias("count")), label)


@job
def stream_late_data(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the topic day by day through the total counter, reporting each day's late records.

    A record is dropped if an earlier day's data has already closed its window. Returns the counter
    table and writes the ``late_records`` report.
    """
    folder = resolve_job_folder(spark, "late_data", out_dir)
    table = ParquetTable(f"{folder}/total_counter")
    events = drop_nulls(
        parse_records(read_records(spark, data_dir), "event_time"), "event_time"
    )
    deliveries = split_into_daily_deliveries(
        events.select(*RECORD_KEY, "msg_time", "event_time"), folder
    )
    with replay_job(spark, folder, deliveries) as run:
        run.start(
            "total", total_counter(deliveries.stream()), table, STRICT_LATENESS_SETTINGS
        )
    write_report(
        count_late_records_per_day(deliveries.delivered()), folder, "late_records"
    )
    return table.read(spark, COUNTER_SCHEMA)


@job
def counter_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the topic day by day, then reconcile the total counter and return the mismatches.

    ``stored_count`` is the value before the repair. Counts are never decreased.
    """
    folder = resolve_job_folder(spark, "counter_repair", out_dir)
    store = MessageStore(f"{folder}/messages")
    table = get_total_counter_table(spark, folder)
    sinks = {
        "total": ForeachBatchSink(
            lambda batch, _: upsert_max_counts(table, batch, "stream")
        )
    }
    deliveries = split_into_daily_deliveries(read_records(spark, data_dir), folder)
    with replay_job(spark, folder, deliveries) as run:
        Analysis(deliveries.as_topic(), store, sinks, strict_lateness=True).start(run)

    mismatches = staged(find_count_mismatches(table.read().drop("day"), store))
    undercounts = mismatches.filter("stored_count < detail_count")
    upsert_max_counts(
        table, undercounts.selectExpr("start", "end", "detail_count AS count"), "repair"
    )
    return mismatches
