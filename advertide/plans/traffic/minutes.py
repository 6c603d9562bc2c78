"""Run the streaming counts in batch over the retained topic, with no watermark delay."""

from pyspark.sql import DataFrame, SparkSession

from advertide.catalog import job
from advertide.sources.tables import read_records
from advertide.streaming.counts import (
    count_adverts_per_minute,
    count_keywords_per_minute,
    count_records_per_minute,
)


@job
def window_total_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all retained messages per minute of event time."""
    return count_records_per_minute(read_records(spark, data_dir))


@job
def window_high_confidence_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the retained likely adverts per minute of event time."""
    return count_adverts_per_minute(read_records(spark, data_dir))


@job
def window_keyword_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the retained messages per minute of event time and keyword."""
    return count_keywords_per_minute(read_records(spark, data_dir))
