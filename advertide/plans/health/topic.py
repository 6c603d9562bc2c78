"""Audit the Kafka topic for duplicate messages and missing offsets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.operators.messages import drop_nulls, parse_records
from advertide.operators.sizing import broadcast_if_small, prepare_lookup_table
from advertide.sources.tables import read_records, read_table
from advertide.workspace import staged

# Offsets are grouped into blocks of 2**16.
_BLOCK_BITS = 16


def find_duplicate_messages(records: DataFrame) -> DataFrame:
    """Find duplicate message ids and summarise differences in content, partition and send time.

    Payloads and texts are compared by SHA-256 digest, and only for the few duplicated ids.
    """
    messages = drop_nulls(parse_records(records, "id", "text"), "id")
    digests = [F.unhex(F.sha2(name, 256)).alias(name) for name in ("msg_value", "text")]
    hashed = staged(messages.select("id", "msg_partition", "msg_time", *digests))
    duplicate_ids = hashed.groupBy("id").count().filter("count > 1").select("id")
    per_id = hashed.join(
        prepare_lookup_table(duplicate_ids), "id", "left_semi"
    ).groupBy("id")
    return per_id.agg(
        F.count("*").alias("copies"),
        F.count_distinct("msg_value").alias("payloads"),
        F.count_distinct("text").alias("texts"),
        F.count_distinct("msg_partition").alias("partitions"),
        F.min("msg_time").alias("first_seen"),
        F.max("msg_time").alias("last_seen"),
    )


def _find_gaps_between_spans(spans: DataFrame, *partition_cols: str) -> DataFrame:
    """Find gaps between consecutive offset ranges (``low`` to ``high``) within each group."""
    window = Window.partitionBy(*partition_cols).orderBy("low")
    previous_high = F.lag("high").over(window)
    gaps = spans.select(
        "msg_partition",
        (previous_high + 1).alias("first_missing"),
        (spans.low - 1).alias("last_missing"),
        (spans.low - previous_high - 1).alias("missing"),
        F.lag("high_time").over(window).alias("time_before"),
        spans.low_time.alias("time_after"),
    )
    return gaps.filter("missing > 0")


def find_offset_gaps(records: DataFrame, block_bits: int = _BLOCK_BITS) -> DataFrame:
    """Find missing offset ranges in each partition, with the send times of adjacent records.

    Record counts identify complete offset blocks. Only records in incomplete blocks are sorted,
    block by block, so auditing a healthy topic shuffles very little data.
    """
    offset = records.msg_offset
    time = records.msg_time
    record_spans = records.select(
        "msg_partition", F.shiftright(offset, block_bits), offset, offset, time, time
    ).toDF("msg_partition", "block", "low", "high", "low_time", "high_time")
    block_keys = ["msg_partition", "block"]
    blocks = staged(
        record_spans.groupBy(block_keys).agg(
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.min_by("low_time", "low").alias("low_time"),
            F.max_by("high_time", "high").alias("high_time"),
            F.count("*").alias("records"),
        )
    )
    incomplete = broadcast_if_small(
        blocks.filter("records <= high - low").select(block_keys)
    )
    intra_block_gaps = _find_gaps_between_spans(
        record_spans.join(incomplete, block_keys, "left_semi"), *block_keys
    )
    return intra_block_gaps.union(_find_gaps_between_spans(blocks, "msg_partition"))


@job
def resend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the messages that were published to the topic more than once.

    If ``texts`` > 1, the message was edited. If ``partitions`` > 1, consumers may receive its
    duplicates in any order.
    """
    return find_duplicate_messages(read_records(spark, data_dir))


@job
def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges where the topic may have lost records.

    Returns one row per gap between two records in a partition, with their send times.
    """
    return find_offset_gaps(read_table(spark, data_dir, "topic_records"))
