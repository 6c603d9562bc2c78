"""Report on feed collectors: connection health, outages and previews of published records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.times import HOUR, MINUTE, SECOND
from advertide.operators.messages import drop_nulls
from advertide.operators.sequences import with_preceding_max
from advertide.sources.tables import read_table
from advertide.sources.topics import DEFAULT_TOPIC_NAME
from advertide.streaming.publishing import PAYLOAD, lines_to_records, classify_lines
from advertide.workspace import staged

CONNECTED, RATE_LIMITED = 200, 429

# Required backoff before a collector reconnects: after a dropped or unanswered connection,
# after an HTTP error, and after hitting the rate limit.
DISCONNECT_BACKOFF_SECONDS = 5
ERROR_BACKOFF_SECONDS = 20
RATE_LIMIT_BACKOFF_SECONDS = 300


def aggregate_connection_traffic(lines: DataFrame) -> DataFrame:
    """Return each connection's data line and keep-alive counts, and longest gap between lines."""
    ts, size = F.col("at"), F.length("line_bytes")
    per_timestamp = lines.groupBy(
        "connection_id", F.unix_micros("received_at").alias("at")
    ).agg(
        F.count("*").alias("lines"),
        F.count_if(size > 0).alias("data_lines"),
        F.count_if(size == 0).alias("keep_alives"),
    )
    lagged = with_preceding_max(
        per_timestamp, "before", ts, ["connection_id"], ts, 10 * MINUTE
    )
    idle_time = F.coalesce(ts - lagged.before, F.when(lagged.lines > 1, 0))
    return lagged.groupBy("connection_id").agg(
        F.sum("data_lines").alias("data_lines"),
        F.sum("keep_alives").alias("keep_alives"),
        (F.max(idle_time) / SECOND).alias("longest_silence_seconds"),
    )


def compute_reconnect_backoffs(connections: DataFrame) -> DataFrame:
    """Compute the required and actual backoff after each connection attempt."""
    # Negate the timestamps so that the preceding maximum finds the next attempt.
    negated_ts = F.col("countdown")
    attempts = connections.withColumn("countdown", -F.unix_micros("opened_at"))
    join_keys = ["collector_id", "countdown"]
    per_timestamp = attempts.groupBy(join_keys).agg(
        F.max("connection_id").alias("last_id")
    )
    next_attempts = with_preceding_max(
        per_timestamp, "next", negated_ts, ["collector_id"], negated_ts, HOUR
    )

    next_has_same_ts = F.col("connection_id") < F.col("last_id")
    next_opened = -F.when(next_has_same_ts, negated_ts).otherwise(F.col("next"))
    actual_backoff = (next_opened - F.unix_micros("closed_at")) / SECOND
    status = F.col("http_status")
    required_backoff = (
        F.when(status == RATE_LIMITED, RATE_LIMIT_BACKOFF_SECONDS)
        .when(status != CONNECTED, ERROR_BACKOFF_SECONDS)
        .otherwise(DISCONNECT_BACKOFF_SECONDS)
    )
    return attempts.join(next_attempts, join_keys).select(
        "connection_id",
        required_backoff.alias("required_wait_seconds"),
        actual_backoff.alias("wait_seconds"),
        (actual_backoff < required_backoff).alias("too_soon"),
    )


def build_connection_report(connections: DataFrame, lines: DataFrame) -> DataFrame:
    """Return traffic and reconnect backoff metrics for every known connection."""
    report = aggregate_connection_traffic(lines).join(
        compute_reconnect_backoffs(connections), "connection_id", "right"
    )
    return report.fillna(0, ["data_lines", "keep_alives"])


def find_outages(connections: DataFrame, lines: DataFrame) -> DataFrame:
    """Find the gaps between a collector's open connections and count failed attempts in each.

    A crashed connection has no close time, so it ends at its last line. An attempt falls in an
    outage if the running maximum of connection end times is not after it. That maximum is also
    the outage's start time and grouping key, which avoids a range join.
    """
    last_lines = lines.groupBy("connection_id").agg(
        F.max("received_at").alias("last_line")
    )
    is_connected = F.col("http_status").eqNullSafe(CONNECTED)
    open_until = F.greatest("opened_at", F.coalesce("closed_at", "last_line"))
    per_timestamp = staged(
        connections.join(last_lines, "connection_id", "left")
        .groupBy("collector_id", "opened_at")
        .agg(
            F.max(F.when(is_connected, open_until)).alias("until"),
            F.count_if(~is_connected).alias("failed"),
            F.count_if(F.col("http_status") == RATE_LIMITED).alias("limited"),
        )
    )
    start = F.col("opened_at")
    end = F.col("until")
    prev_max_end = F.col("covered")
    timeline = with_preceding_max(
        per_timestamp, "covered", end, ["collector_id"], F.unix_micros(start), HOUR
    )

    max_end = F.greatest(prev_max_end, end)
    reconnection = F.struct(
        F.when(end.isNotNull() & (prev_max_end < start), prev_max_end).alias(
            "outage_start"
        ),
        F.lit(True).alias("ends_it"),
    )
    failures = F.struct(
        F.when(max_end <= start, max_end).alias("outage_start"),
        F.lit(False).alias("ends_it"),
    )
    events = drop_nulls(
        timeline.select("*", F.inline(F.array(reconnection, failures))), "outage_start"
    )
    outages = events.groupBy("collector_id", "outage_start").agg(
        F.max(F.when(events.ends_it, start)).alias("outage_end"),
        F.sum(F.when(events.ends_it, 0).otherwise(events.failed)).alias(
            "failed_attempts"
        ),
        F.sum(F.when(events.ends_it, 0).otherwise(events.limited)).alias(
            "rate_limited"
        ),
    )
    return drop_nulls(outages, "outage_end")


def _read_feed_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    connections = read_table(spark, data_dir, "feed_connections")
    return connections, read_table(spark, data_dir, "feed_lines")


@job
def connection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each connection's traffic and idle time, and whether it was reopened too soon.

    The service requires a backoff before reconnecting: 5 seconds by default, 20 after an HTTP
    error and 300 after a rate limit. Collectors that ignore it risk being locked out.
    """
    return build_connection_report(*_read_feed_tables(spark, data_dir))


@job
def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods when a collector had no open connection, to explain dips in the counts.

    Each outage is a gap between two connected intervals, reported with its number of failed
    connection attempts.
    """
    return find_outages(*_read_feed_tables(spark, data_dir))


@job
def line_source_keepalive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's lines as text, excluding keep-alives and undecodable lines.

    These are exactly the lines that would be published.
    """
    lines = classify_lines(read_table(spark, data_dir, "feed_lines"))
    value = lines.line_bytes.cast("string").alias("value")
    payloads = lines.filter(lines.kind == PAYLOAD)
    return payloads.select("line_id", "connection_id", "received_at", value)


@job
def kafka_record_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the Kafka records that would be published if keyed by message id.

    A payload without a parsable id has a null key.
    """
    lines = classify_lines(read_table(spark, data_dir, "feed_lines"))
    return lines_to_records(lines, DEFAULT_TOPIC_NAME, key=None).select(
        F.col("msg_offset").alias("line_id"),
        "topic",
        F.col("msg_key").cast("string").alias("key"),
        F.length("msg_value").alias("value_bytes"),
    )
