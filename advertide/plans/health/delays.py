"""Measure ingestion lag and the late records dropped under different watermark delays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.times import (
    DAY,
    MILLISECOND,
    MINUTE,
    SECOND,
    floor_div,
    micros_between,
    to_period_index,
    to_utc_date,
)
from advertide.operators.messages import drop_nulls, parse_records
from advertide.operators.scoring import with_advert_flag
from advertide.operators.sequences import with_preceding_max
from advertide.sources.tables import create_literal_df, read_records
from advertide.workspace import staged

ALLOWED_LATENESS_MINUTES = (0, 1, 5, 15, 60, 1440)

_BATCH_INTERVAL = 5 * SECOND
_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}

# The relative rank error of each approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000


def simulate_late_drops(
    records: DataFrame, delay_minutes: Sequence[int] = ALLOWED_LATENESS_MINUTES
) -> DataFrame:
    """Count the late records a stream with five-second micro-batches would drop for each delay.

    Records are pre-aggregated by batch and event-time minute. Comparing each minute with the
    maximum from all earlier batches then evaluates every watermark delay in one pass.
    """
    messages = with_advert_flag(
        drop_nulls(parse_records(records, "text", "event_time"), "event_time")
    )
    counts = staged(
        messages.groupBy(
            to_period_index(messages.msg_time, _BATCH_INTERVAL).alias("batch"),
            to_period_index(messages.event_time, MINUTE).alias("minute"),
        ).agg(F.count("*").alias("n"), F.count_if("is_high").alias("high"))
    )
    batches = counts.groupBy("batch").agg(F.max("minute").alias("latest"))
    event_time_progress = with_preceding_max(
        batches, "reached", F.col("latest"), [], F.col("batch"), DAY // _BATCH_INTERVAL
    )
    is_dropped = F.col("minute") + 1 <= F.col("reached") - F.col("delay_minutes")
    drop_counts = (
        counts.join(event_time_progress, "batch")
        .withColumn("delay_minutes", F.explode(F.lit(list(delay_minutes))))
        .groupBy("delay_minutes")
        .agg(
            F.sum("n").alias("records"),
            F.sum(F.when(is_dropped, F.col("n"))).alias("lost_records"),
            F.sum(F.when(is_dropped, F.col("high"))).alias("lost_high"),
            F.count_distinct(F.when(is_dropped, F.col("minute"))).alias(
                "affected_windows"
            ),
        )
    )
    delays = create_literal_df(
        records.sparkSession, [(delay,) for delay in delay_minutes], "delay_minutes"
    )
    all_delays = delays.select(delays.delay_minutes.cast("int"))
    return all_delays.join(drop_counts, "delay_minutes", "left").fillna(0)


def compute_lag_quantiles(records: DataFrame) -> DataFrame:
    """Compute approximate lag quantiles and the exact maximum per arrival day, in milliseconds."""
    messages = drop_nulls(parse_records(records, "event_time"), "event_time")
    lag_ms = floor_div(
        micros_between(messages.event_time, messages.msg_time), MILLISECOND
    )
    quantiles = F.percentile_approx(
        lag_ms, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return messages.groupBy(to_utc_date(messages.msg_time).alias("day")).agg(
        F.count("*").alias("records"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        F.max(lag_ms).alias("max_lag_ms"),
    )


@job
def late_loss_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the late records dropped under a one-minute watermark delay and under other delays.

    Returns one row per delay, counting dropped records, dropped likely adverts and affected windows.
    """
    return simulate_late_drops(read_records(spark, data_dir))


@job
def approx_ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily ingestion lag quantiles to help choose a watermark delay.

    Lag is send time minus event time, and can be negative because of clock skew.
    """
    return compute_lag_quantiles(read_records(spark, data_dir))
