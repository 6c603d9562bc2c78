"""Load feed captures from text files into a message store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.functions.scores import is_high
from advertide.functions.terms import DEFAULT_TERMS, TermLists
from advertide.operators.validation import DETAIL, QUARANTINE, validate_and_score
from advertide.sinks.messages import MessageStore
from advertide.sources.captures import stream_captures
from advertide.streaming.runner import create_backlog_job

CAPTURE_ORIGIN = {"capture_date": "date", "capture_file": "string"}

# Keep-alives go to neither detail nor quarantine. An empty marker row lets line counts reconcile.
KEEP_ALIVE = "keep_alive"


def load_captures(
    spark: SparkSession,
    capture_path: str,
    out_dir: str,
    terms: TermLists = DEFAULT_TERMS,
) -> MessageStore:
    """Load capture files incrementally, skipping those already loaded into ``out_dir``."""
    store = MessageStore(f"{out_dir}/messages", CAPTURE_ORIGIN)
    lines = validate_and_score(
        stream_captures(spark, capture_path), list(CAPTURE_ORIGIN), terms
    )
    section = F.when(lines.value == "", KEEP_ALIVE).otherwise(lines.section)
    with create_backlog_job(spark, out_dir) as run:
        run.start("captures", lines.withColumn("section", section), store)
    return store


def count_daily_line_outcomes(spark: SparkSession, store: MessageStore) -> DataFrame:
    """Count the loaded lines per capture date, in total and by outcome."""
    section = F.col("section")
    is_keep_alive = section == KEEP_ALIVE
    is_message = section == DETAIL
    is_rejected = (section == QUARANTINE) & F.col("rejected")
    by_date = store.read(spark).groupBy("capture_date")
    return by_date.agg(
        F.count_if(is_keep_alive | is_message | is_rejected).alias("lines"),
        F.count_if(is_keep_alive).alias("keep_alives"),
        F.count_if(is_message).alias("messages"),
        F.count_if(is_rejected).alias("unusable"),
        F.count_if(is_message & is_high(F.col("confidence"))).alias("high_messages"),
    )
