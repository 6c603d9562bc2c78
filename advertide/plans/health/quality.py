"""Daily data quality metrics: valid records and validation failures by reason."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.times import to_utc_date
from advertide.operators.messages import MESSAGE_FIELDS, parse_records
from advertide.operators.validation import first_fault
from advertide.sources.tables import RECORD_KEY, read_records

VALID_OUTCOME = "sound"


def count_daily_outcomes(records: DataFrame) -> DataFrame:
    """Return the record count, share and an example record key per arrival day and ``outcome``."""
    messages = parse_records(records, *MESSAGE_FIELDS)
    outcome = F.coalesce(first_fault(), F.lit(VALID_OUTCOME)).alias("outcome")
    per_partition = messages.groupBy(
        to_utc_date(messages.msg_time).alias("day"), outcome, "msg_partition"
    ).agg(F.count("*").alias("records"), F.min("msg_offset").alias("msg_offset"))
    counts = per_partition.groupBy("day", "outcome").agg(
        F.sum("records").alias("records"), F.min(F.struct(*RECORD_KEY)).alias("example")
    )
    share = counts.records / F.sum("records").over(Window.partitionBy("day"))
    return counts.select("day", "outcome", "records", share.alias("share"), "example.*")


@job
def daily_fault_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's share of records by quarantine reason, to reveal rising error rates.

    Valid records have the outcome 'sound'. ``msg_partition`` and ``msg_offset`` identify an
    example record.
    """
    return count_daily_outcomes(read_records(spark, data_dir))
