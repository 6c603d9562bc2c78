"""Dashboard time series. Each aggregates first, so later steps scale with time, not traffic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_div,
    to_period_index,
    period_start,
)
from advertide.operators.scoring import (
    filter_adverts_with_topics,
    count_adverts,
    explode_topics,
)
from advertide.sources.tables import read_records
from advertide.streaming.counts import (
    high_shares,
    count_keywords_per_minute,
    parse_timestamped_texts,
)
from advertide.workspace import staged

_MINUTES_PER_DAY = DAY // MINUTE
_LOOKBACK_MINUTES = HOUR // MINUTE - 1


def roll_up_keyword_counts(counts_df: DataFrame) -> DataFrame:
    """Sum keyword counts by hour, by day and overall, with each period's peak minute."""
    period_by_grain = F.create_map(
        *(F.lit("hour"), period_start(counts_df.start, HOUR)),
        *(F.lit("day"), period_start(counts_df.start, DAY)),
        *(F.lit("all"), F.lit(None)),
    )
    peak_sort_key = F.struct(-F.col("count"), "start")
    totals_df = (
        counts_df.select("*", F.explode(period_by_grain).alias("grain", "period"))
        .groupBy("grain", "period", "keyword")
        .agg(
            F.coalesce("period", F.min("start")).alias("period_start"),
            F.sum("count").alias("count"),
            F.count("*").alias("active_minutes"),
            F.max("count").alias("peak_count"),
            F.min(peak_sort_key)["start"].alias("peak_minute"),
        )
    )
    return totals_df.select(
        "grain",
        "period_start",
        "keyword",
        "count",
        "active_minutes",
        "peak_count",
        "peak_minute",
    )


def build_minute_series(counts_df: DataFrame) -> DataFrame:
    """Build a gap-filled minute series with rolling one-hour totals for each day that has counts.

    Each day's last minutes are replicated into the next day's window partition, so days can be
    aggregated in parallel.
    """
    minute, day = F.col("minute"), F.col("day")
    minute_counts_df = staged(
        counts_df.select(
            to_period_index(counts_df.start, MINUTE).alias("minute"),
            "total_count",
            "high_count",
        )
    )
    day_index = floor_div(minute, _MINUTES_PER_DAY)
    affected_days = F.sequence(
        day_index, floor_div(minute + _LOOKBACK_MINUTES, _MINUTES_PER_DAY)
    )
    all_minutes = F.sequence(day * _MINUTES_PER_DAY, (day + 1) * _MINUTES_PER_DAY - 1)
    days_df = minute_counts_df.select(day_index.alias("day")).distinct()
    time_spine_df = days_df.select(
        "day", F.explode(all_minutes).alias("minute"), F.lit(True).alias("shown")
    )
    filled_df = (
        minute_counts_df.withColumn("day", F.explode(affected_days))
        .join(time_spine_df, ["day", "minute"], "full")
        .fillna(0)
    )
    rolling_window = (
        Window.partitionBy("day").orderBy("minute").rangeBetween(-_LOOKBACK_MINUTES, 0)
    )
    series_df = filled_df.withColumns(
        {
            f"{name}_last_hour": F.sum(f"{name}_count").over(rolling_window)
            for name in ("total", "high")
        }
    )
    return series_df.filter("shown").select(
        F.timestamp_micros(minute * MINUTE).alias("start"),
        "total_count",
        "high_count",
        "total_last_hour",
        "high_last_hour",
        F.try_divide("high_last_hour", "total_last_hour").alias("high_share_last_hour"),
    )


def rank_hourly_topics(records: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each hour's top topics in likely adverts, with their share of those adverts."""
    mentions_df = explode_topics(
        filter_adverts_with_topics(parse_timestamped_texts(records))
    )
    hour_start = period_start(mentions_df.event_time, HOUR).alias("hour_start")
    counts_df = mentions_df.groupBy(hour_start, "keyword").agg(
        F.count("*").alias("count"), count_adverts().alias("adverts")
    )
    hour_window = Window.partitionBy("hour_start")
    ranked_df = counts_df.select(
        "hour_start",
        F.row_number()
        .over(hour_window.orderBy(F.desc("count"), "keyword"))
        .alias("rank"),
        "keyword",
        "count",
        (F.col("count") / F.sum("adverts").over(hour_window)).alias("share"),
    )
    return ranked_df.filter(F.col("rank") <= top_n)


@job
def counter_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up keyword counts by hour, day and all time, with each period's peak minute.

    ``grain`` is 'hour', 'day' or 'all'. Ties for the peak go to the earliest minute.
    """
    return roll_up_keyword_counts(
        count_keywords_per_minute(read_records(spark, data_dir))
    )


@job
def dashboard_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled per-minute counts of all messages and likely adverts.

    Every minute of each day with traffic gets a row. The rolling one-hour totals span day
    boundaries.
    """
    return build_minute_series(high_shares(read_records(spark, data_dir)))


@job
def top_keywords_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five most frequent topics of each hour.

    Only likely adverts are counted, and ties are broken by topic name.
    """
    return rank_hourly_topics(read_records(spark, data_dir))
