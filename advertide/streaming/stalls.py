"""Detect stalled connections in the stream of feed lines.

The feed sends keep-alive lines when idle, so a gap longer than a collector's read timeout means
that the connection has stalled, unless it was closed. A stalled feed produces no rows to advance
the watermark, so the lines are unioned with a stream of clock ticks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.operators.counters import MINUTE_WINDOWS
from advertide.operators.watermarks import (
    STREAM_TIME_COLUMN,
    to_event_time,
    with_watermark,
)
from advertide.sinks import BatchSink, ForeachBatchSink
from advertide.sinks.files import BatchedTable
from advertide.sources.tables import read_table, stream_parquet, stream_table
from advertide.streaming.runner import (
    LOCAL_SESSION_MERGE_SETTINGS,
    StreamJob,
    create_backlog_job,
)
from advertide.workspace import resolve_job_folder

READ_TIMEOUT = "40 seconds"
STALL_SCHEMA = "connection_id bigint, flowing_since timestamp, silent_since timestamp, lines bigint"


def create_live_clock(spark: SparkSession) -> DataFrame:
    """Create a rate stream with one tick per second, for a live job."""
    ticks = spark.readStream.format("rate").option("numPartitions", 1).load()
    return ticks.select(ticks.timestamp.alias("received_at"))


def create_backlog_clock(
    spark: SparkSession, clock_dir: str, now: str | None = None
) -> DataFrame:
    """Append a tick at the ISO timestamp ``now`` or the current time, and stream all ticks."""
    tick_time = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    tick = spark.range(1, numPartitions=1).select(tick_time.alias("received_at"))
    tick.write.mode("append").parquet(clock_dir)
    return stream_parquet(spark, clock_dir, tick.schema)


def detect_stalls(
    lines: DataFrame, clock: DataFrame, timeout: str, lateness: str
) -> DataFrame:
    """Emit a row whenever a connection receives no line for ``timeout``, which expires at ``end``.

    ``flowing_since`` and ``lines`` are the start and line count of the session before the stall.
    """
    events = lines.select("connection_id", "received_at").unionByName(clock, True)
    sessions = (
        with_watermark(events, "received_at", lateness)
        .groupBy("connection_id", F.session_window(STREAM_TIME_COLUMN, timeout))
        .agg(
            F.min("received_at").alias("flowing_since"),
            F.max("received_at").alias("silent_since"),
            F.count("connection_id").alias("lines"),
        )
    )
    expired_sessions = sessions.filter("lines > 0").select(
        "*", to_event_time("session_window.end")
    )
    return expired_sessions.drop("session_window")


def start_stall_alerts(
    stream_job: StreamJob,
    data_dir: str,
    clock: DataFrame,
    sink: BatchSink,
    timeout: str = READ_TIMEOUT,
    lateness: str = MINUTE_WINDOWS.lateness,
) -> None:
    """Start a query that appends an alert to ``sink`` for each stall.

    A stall is skipped if, at processing time, the connection table shows that the connection was
    closed by the time the timeout expired.
    """

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        connections = read_table(batch_df.sparkSession, data_dir, "feed_connections")
        closed_by_deadline = (connections.connection_id == batch_df.connection_id) & (
            connections.closed_at <= batch_df.end
        )
        sink.append(
            batch_df.join(connections, closed_by_deadline, "left_anti").drop("end"),
            batch_id,
        )

    stalls = detect_stalls(
        stream_table(stream_job.spark, data_dir, "feed_lines"), clock, timeout, lateness
    )
    stream_job.start(
        "feed_stalls",
        stalls,
        ForeachBatchSink(write_alerts),
        LOCAL_SESSION_MERGE_SETTINGS,
    )


@job
def stream_feed_stalls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: str | None = None,
) -> DataFrame:
    """Append an alert when an open connection sends no data or keep-alive for 40 seconds.

    A connection is monitored from its first line, and the alert is emitted once the clock is one
    minute past the timeout. To replay historical lines over several runs, pass each run a ``now``,
    such as 2025-03-27T06:00:00Z; lines older than a previous run's time are dropped as late.
    """
    job_dir = resolve_job_folder(spark, "feed_stalls", out_dir)
    table = BatchedTable(f"{job_dir}/feed_stalls")
    with create_backlog_job(spark, job_dir) as stream_job:
        start_stall_alerts(
            stream_job,
            data_dir,
            create_backlog_clock(spark, f"{job_dir}/clock", now),
            table,
        )
    return table.read(spark, STALL_SCHEMA)
