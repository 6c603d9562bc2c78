"""Forecast the last day's hourly advert counts per topic from the preceding days.

Most topics are too sparse for their own hourly history to be reliable. Each forecast is shrunk
towards a pooled estimate, the hourly volume across all topics times the topic's median share, with
less shrinkage as the topic's history grows. Weighted medians make it robust to one-off spikes: all
earlier days contribute, but those of the target's day type (weekday or weekend) get more weight.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.times import DAY, HOUR, to_period_index, to_utc_date
from advertide.operators.messages import drop_nulls
from advertide.operators.posts import deduplicate_posts
from advertide.operators.scoring import filter_adverts_with_topics, explode_topics
from advertide.sinks.files import create_empty_df
from advertide.sources.tables import read_posts
from advertide.workspace import staged

_FORECAST_SCHEMA = "keyword string, hour_start timestamp, actual bigint, baseline double, forecast double"

_HOURS_PER_DAY = DAY // HOUR
_SATURDAY = 5

# Effective advert count for an hour at which a topic's own history gets half the weight.
_SHRINKAGE_PRIOR_COUNT = 200


def count_hourly_adverts(posts: DataFrame) -> DataFrame:
    """Count distinct likely adverts per ``keyword``, ``day`` and ``hour`` of the day."""
    hour = F.pmod(to_period_index(posts.created_at, HOUR), F.lit(_HOURS_PER_DAY)).alias(
        "hour"
    )
    adverts = filter_adverts_with_topics(drop_nulls(posts, "created_at"))
    deduplicated = deduplicate_posts(
        adverts, to_utc_date(posts.created_at).alias("day"), hour, "topics"
    )
    return (
        explode_topics(deduplicated)
        .groupBy("keyword", "day", "hour")
        .agg(F.count("*").alias("n"))
    )


def _compute_day_weights(history: list[date], target: date) -> list[int]:
    """Weight each day of the target's day type as much as all days of the other type combined."""
    same_type_flags = [
        (day.weekday() >= _SATURDAY) == (target.weekday() >= _SATURDAY)
        for day in history
    ]
    return [
        max(same_type_flags.count(False), 1) if is_same_type else 1
        for is_same_type in same_type_flags
    ]


def _forecast_by_hour(
    past_counts: DataFrame, history: list[date], target: date
) -> DataFrame:
    join_keys = ["keyword", "day", "hour"]
    grid = (
        past_counts.select("keyword")
        .distinct()
        .withColumn("day", F.explode(F.lit(history)))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_DAY - 1))))
    )

    def sum_over(*partition_cols: str) -> Column:
        return F.sum("n").over(Window.partitionBy(*partition_cols))

    zero_filled = grid.join(past_counts, join_keys, "left").fillna(0)
    features = zero_filled.withColumns(
        {
            "rhythm": sum_over("day", "hour"),
            "share": sum_over("day", "keyword") / sum_over("day"),
        }
    )
    weights = _compute_day_weights(history, target)
    day_weight = F.map_from_arrays(F.lit(history), F.lit(weights))[F.col("day")]

    def weighted_median(col_name: str) -> Column:
        return F.percentile(col_name, 0.5, day_weight)

    pooled_estimate = weighted_median("rhythm") * weighted_median("share")
    effective_count = pooled_estimate * sum(weights) / max(weights)
    topic_weight = effective_count / (effective_count + _SHRINKAGE_PRIOR_COUNT)
    return features.groupBy("keyword", "hour").agg(
        F.avg("n").alias("baseline"),
        (
            topic_weight * weighted_median("n") + (1 - topic_weight) * pooled_estimate
        ).alias("forecast"),
    )


def forecast_last_day(counts: DataFrame) -> DataFrame:
    """Return ``actual``, ``forecast`` and mean ``baseline`` per topic and hour of the last day."""
    counts = staged(counts)
    days = sorted(day for (day,) in counts.select("day").distinct().collect())
    if len(days) < 2:
        return create_empty_df(counts.sparkSession, _FORECAST_SCHEMA)
    *history, target = days
    forecasts = _forecast_by_hour(counts.filter(counts.day < target), history, target)
    actuals = counts.filter(counts.day == target).select("keyword", "hour", "n")
    day_start_micros = F.unix_date(F.lit(target)).cast("long") * DAY
    return forecasts.join(actuals, ["keyword", "hour"], "left").select(
        "keyword",
        F.timestamp_micros(day_start_micros + F.col("hour") * HOUR).alias("hour_start"),
        F.coalesce("n", F.lit(0)).alias("actual"),
        "baseline",
        "forecast",
    )


@job
def keyword_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last day's hourly advert counts per topic, with actuals and a naive baseline.

    The forecast uses only earlier days, so the result serves as a backtest.
    ``baseline`` is the mean count for the same hour on those days.
    """
    return forecast_last_day(count_hourly_adverts(read_posts(spark, data_dir)))
