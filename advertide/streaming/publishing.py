"""Publish to the message topic from the collectors' raw feed or from the post archive."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.payload import encode_payload
from advertide.operators.messages import parse_records, parse_values
from advertide.operators.selection import STANDARD_RULES, FilterRule, select_posts
from advertide.sinks import ForeachBatchSink, Sink
from advertide.sinks.files import BatchedTable, ParquetTable
from advertide.sources.tables import (
    RECURSIVE_LOOKUP_OPTIONS,
    SCHEMAS,
    stream_parquet,
    stream_table,
    table_path,
)
from advertide.sources.topics import FolderTopic, Topic, to_topic_records
from advertide.streaming.analysis import Analysis, AnalysisFolder
from advertide.streaming.runner import StreamJob, create_backlog_job
from advertide.workspace import resolve_job_folder, staged

# The constant key that consumers of the topic expect on every record.
DEFAULT_KEY = "tweet"

PAYLOAD = "payload"
DROPPED = "dropped"
UNDECODABLE = "undecodable"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add a ``kind`` column to feed lines, marking empty (keep-alive) and null lines as dropped."""
    kind = (
        F.when(F.coalesce(F.length("line_bytes"), F.lit(0)) == 0, DROPPED)
        .when(F.is_valid_utf8(F.col("line_bytes").cast("string")), PAYLOAD)
        .otherwise(UNDECODABLE)
    )
    return lines.withColumn("kind", kind)


def lines_to_records(
    classified_lines: DataFrame, topic: str, key: str | None
) -> DataFrame:
    """Wrap each payload line unchanged in a record, keyed by ``key`` or, if None, by message id."""
    payloads = classified_lines.filter(F.col("kind") == PAYLOAD)
    payloads = payloads.withColumn("value", F.col("line_bytes").cast("string"))
    keyed = (
        parse_values(payloads, "id")
        if key is None
        else payloads.withColumn("id", F.lit(key))
    )
    return to_topic_records(
        keyed, topic, keyed.id, keyed.value, keyed.line_id, keyed.received_at
    )


@dataclass(frozen=True)
class Publisher:
    """Configuration for publishing the raw feed to a topic.

    Attributes:
        feed: The Parquet folder where collectors write the lines they receive.
        topic: The topic to publish to.
        set_aside: The dead-letter sink for lines that are not valid UTF-8, written unchanged.
        key: The key for every record. Kafka routes equal keys to the same partition, so pass None
            to key records by message id when a single partition is not enough.
    """

    feed: str
    topic: Topic
    set_aside: Sink
    key: str | None = DEFAULT_KEY

    def start(self, run: StreamJob) -> None:
        """Start publishing. Each batch reports counts by kind in the ``lines`` observed metric."""
        lines = classify_lines(
            stream_parquet(run.spark, self.feed, SCHEMAS["feed_lines"])
        )
        kinds = (PAYLOAD, DROPPED, UNDECODABLE)
        metrics = [F.count_if(lines.kind == kind).alias(kind) for kind in kinds]
        observed = lines.observe("lines", *metrics)
        run.start(
            "publish", lines_to_records(observed, self.topic.name, self.key), self.topic
        )
        run.start(
            "set_aside",
            lines.filter(lines.kind == UNDECODABLE).drop("kind"),
            self.set_aside,
        )
        run.finish_stage()


def create_folder_publisher(data_dir: str, folder: str) -> Publisher:
    """Create a publisher from ``feed_lines`` in ``data_dir`` to a topic in the job folder."""
    feed = table_path(data_dir, "feed_lines")
    return Publisher(
        feed, FolderTopic(f"{folder}/topic"), ParquetTable(f"{folder}/undecodable")
    )


def build_selected_post_records(
    posts: DataFrame, topic: str, rules: Sequence[FilterRule] = STANDARD_RULES
) -> DataFrame:
    """Build a topic record for each row that matches a rule, using the feed's payload format."""
    columns = ["post_id", "text", "author_id", "created_at", "rule_tags"]
    selected = select_posts(posts, rules)
    return to_topic_records(
        selected,
        topic,
        key=selected.post_id.cast("string"),
        value=encode_payload(*map(F.col, columns)),
        position=selected.post_id,
        sent_at=F.current_timestamp(),
    )


def publish_unseen(records: DataFrame, batch_id: int, published: BatchedTable) -> None:
    """Deduplicate records by offset (here the post id) and append those not yet published.

    The archive is not ordered by time, so a watermark could not evict ids from state. Instead of
    keeping state, each batch is anti-joined against the published offsets in its own range.
    """
    deduplicated = staged(records.dropDuplicates(["msg_offset"]))
    min_offset, max_offset = deduplicated.select(
        F.min("msg_offset"), F.max("msg_offset")
    ).first()
    existing = published.read(records.sparkSession, "msg_offset bigint")
    existing_in_range = existing.filter(
        existing.msg_offset.between(min_offset, max_offset)
    )
    published.append(
        deduplicated.join(existing_in_range, "msg_offset", "left_anti"), batch_id
    )


@job
def feed_publish_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the raw feed to the topic unchanged, excluding keep-alives and undecodable lines.

    Lines that are not valid UTF-8 are written to the ``undecodable`` table. Returns the decoded
    topic records.
    """
    folder = resolve_job_folder(spark, "publish", out_dir)
    publisher = create_folder_publisher(data_dir, folder)
    with create_backlog_job(spark, folder) as run:
        publisher.start(run)
    return publisher.topic.read(spark).select(
        F.col("msg_offset").alias("line_id"),
        "topic",
        F.col("msg_key").cast("string").alias("key"),
        F.col("msg_value").cast("string").alias("value"),
    )


@job
def feed_to_counters_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the raw feed, analyse the topic, and pivot the counters to one row per minute.

    The analysis depends only on the topic. A count is null if its counter wrote no row for that
    minute.
    """
    folder = resolve_job_folder(spark, "feed_to_counters", out_dir)
    publisher = create_folder_publisher(data_dir, folder)
    analysis = AnalysisFolder(spark, folder)
    with create_backlog_job(spark, folder) as run:
        publisher.start(run)
        Analysis(publisher.topic, analysis.store, analysis.counters).start(run)

    sum_exprs = [
        F.sum(F.when(F.col("output") == name, F.col("count"))).alias(f"{name}_count")
        for name in analysis.counters
    ]
    minute_counts = analysis.counter_rows().groupBy("start", "end").agg(*sum_exprs)
    return minute_counts.filter(F.isnotnull("total_count"))


@job
def rule_select_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the archived posts that match the standard rules, so the analysis can consume them.

    Each post is published once, keyed by its id. Returns the topic records, parsed the same way as
    in the analysis.
    """
    folder = resolve_job_folder(spark, "select_publish", out_dir)
    topic = FolderTopic(f"{folder}/topic", options=RECURSIVE_LOOKUP_OPTIONS)
    sink = ForeachBatchSink(partial(publish_unseen, published=BatchedTable(topic.path)))
    records = build_selected_post_records(
        stream_table(spark, data_dir, "posts"), topic.name
    )
    with create_backlog_job(spark, folder) as run:
        run.start("publish_posts", records, sink)

    fields = ("id", "text", "author_id", "created_at")
    return parse_records(topic.read(spark), *fields, "matching_rules").select(
        F.col("msg_key").cast("string").alias("key"),
        *fields,
        F.array_join("matching_rules.tag", ",").alias("rule_tags"),
    )
