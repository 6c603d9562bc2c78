"""Hourly usage per account: the number of messages matched by the account's rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.entities import extract_rule_ids
from advertide.operators.counters import HOUR_WINDOWS, aggregate_by_window
from advertide.operators.messages import parse_records
from advertide.operators.scoring import with_advert_flag
from advertide.sinks import BatchSink, ForeachBatchSink
from advertide.sinks.files import BatchedTable
from advertide.sources.tables import read_table
from advertide.sources.topics import stream_records
from advertide.streaming.runner import StreamJob, create_backlog_job
from advertide.workspace import resolve_job_folder

USAGE_SCHEMA = "start timestamp, end timestamp, account_id bigint, messages bigint, high_messages bigint"

_COUNT_COLUMNS = ("messages", "high_messages")


def count_by_rule_set(records: DataFrame) -> DataFrame:
    """Count records and likely adverts per hour and set of matching rules."""
    messages = with_advert_flag(
        parse_records(records, "text", "event_time", "matching_rules")
    )
    keyed_df = messages.withColumn(
        "rule_set", F.sort_array(extract_rule_ids(F.col("matching_rules")))
    )
    return aggregate_by_window(
        keyed_df,
        HOUR_WINDOWS,
        ["rule_set"],
        messages=F.count("*"),
        high_messages=F.count_if("is_high"),
    )


def account_usage(counts: DataFrame, rules: DataFrame) -> DataFrame:
    """Attribute each rule set's counts once to every account that owns a rule in the set.

    Rule sets with no known account are attributed to a null ``account_id``.
    """
    rule_accounts = rules.select(F.col("rule_id").cast("string"), "account_id")
    exploded_df = counts.withColumn("rule_id", F.explode_outer("rule_set"))
    by_rule_set = exploded_df.join(rule_accounts, "rule_id", "left").groupBy(
        *counts.columns
    )
    rule_set_accounts = by_rule_set.agg(F.collect_set("account_id").alias("accounts"))
    attributed_df = rule_set_accounts.withColumn(
        "account_id", F.explode_outer("accounts")
    )
    sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    return attributed_df.groupBy("start", "end", "account_id").agg(*sum_exprs)


def start_account_usage(
    stream_job: StreamJob, records: DataFrame, data_dir: str, sink: BatchSink
) -> None:
    """Append finalised hourly usage to ``sink``, re-reading the rule table for each micro-batch.

    The rules are joined to the small hourly aggregate rather than to individual messages.
    """

    def write_usage(batch_df: DataFrame, batch_id: int) -> None:
        rules = read_table(batch_df.sparkSession, data_dir, "committed_rules")
        sink.append(account_usage(batch_df, rules), batch_id)

    stream_job.start(
        "account_usage", count_by_rule_set(records), ForeachBatchSink(write_usage)
    )


@job
def stream_account_usage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each account's counts of messages and likely adverts for every finalised hour.

    A message counts once per account, however many of the account's rules matched. Messages that
    match no known rule have a null account.
    """
    job_dir = resolve_job_folder(spark, "account_usage", out_dir)
    table = BatchedTable(f"{job_dir}/account_usage")
    with create_backlog_job(spark, job_dir) as stream_job:
        start_account_usage(
            stream_job, stream_records(spark, data_dir), data_dir, table
        )
    return table.read(spark, USAGE_SCHEMA)
