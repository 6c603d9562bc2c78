"""Upsert each micro-batch into stored tables, accepting arbitrarily late records.

A merge writes only the day partitions or message ids that the batch affects. Merges are
idempotent: a record that is replayed after a failure or redelivered changes nothing.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.scores import split_keywords
from advertide.functions.times import to_utc_date
from advertide.operators.counters import (
    KEYWORD_COUNTER_SCHEMA,
    MINUTE_WINDOWS,
    aggregate_by_window,
)
from advertide.operators.messages import MESSAGE_FIELDS, drop_nulls, parse_records
from advertide.operators.scoring import with_scores
from advertide.operators.sizing import broadcast_if_small, prepare_lookup_table
from advertide.sinks import ForeachBatchSink
from advertide.sinks.merging import merge_batch_idempotently
from advertide.sinks.versioned import VersionedTable
from advertide.sources.deliveries import split_into_daily_deliveries
from advertide.sources.tables import RECORD_KEY, read_records
from advertide.sources.topics import Topic
from advertide.streaming.counts import parse_timestamped_texts
from advertide.streaming.runner import StreamJob, replay_job
from advertide.workspace import resolve_job_folder, staged

_MERGED_COUNTER_SCHEMA = f"{KEYWORD_COUNTER_SCHEMA}, deliveries bigint, day date"

# Columns of a message's latest record: the arrival-order sort keys first, then the content.
_LATEST_COLUMNS = {
    "msg_time": "timestamp",
    "msg_partition": "int",
    "msg_offset": "bigint",
    "text": "string",
    "author_id": "string",
    "createddatetimeutc": "timestamp",
    "confidence": "float",
    "keywords": "string",
}
_MESSAGE_COLUMNS = {
    "id": "string",
    "copies": "bigint",
    "first_seen": "timestamp",
} | _LATEST_COLUMNS
_DELTA_COLUMNS = {**_MESSAGE_COLUMNS, "delta": "int", "replaces": "int"}


def get_keyword_counter_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of merged per-minute keyword counts, partitioned by day."""
    return VersionedTable(spark, path, _MERGED_COUNTER_SCHEMA, ["day"])


class CurrentMessages:
    """A merge-on-read table with one current row per message id.

    Each batch appends a numbered delta containing only the rows it changed. An updated row's
    ``replaces`` column identifies the delta of its previous version, which reads filter out.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.deltas = VersionedTable(
            spark, path, ", ".join(map(" ".join, _DELTA_COLUMNS.items()))
        )

    def read(self) -> DataFrame:
        stored_df = self.deltas.read()
        superseded_keys = prepare_lookup_table(
            drop_nulls(stored_df, "replaces").selectExpr("id", "replaces AS delta")
        )
        return stored_df.join(superseded_keys, ["id", "delta"], "left_anti").select(
            *_MESSAGE_COLUMNS
        )

    def merge(self, versions: DataFrame) -> None:
        """Upsert a batch from ``build_message_versions``, keeping the latest record per id."""
        merge_batch_idempotently(self.deltas, versions, self._add_delta)

    def compact(self) -> None:
        """Rewrite the table as a single delta without superseded rows, if it has any."""
        if not drop_nulls(self.deltas.read(), "replaces").isEmpty():
            self.deltas.replace(self._numbered(self.read()), "compaction")

    def _numbered(self, df: DataFrame) -> DataFrame:
        return df.withColumn("delta", F.lit(len(self.deltas.labels())))

    def _add_delta(self, versions: DataFrame, label: str) -> None:
        incoming_df = versions.withColumns(
            {"copies": F.lit(1), "first_seen": versions.msg_time}
        )
        combined_df = self.rows_of(versions.select("id")).unionByName(
            incoming_df, allowMissingColumns=True
        )
        merged_df = combined_df.groupBy("id").agg(
            F.sum("copies").alias("copies"),
            F.min("first_seen").alias("first_seen"),
            F.max(F.struct(*_LATEST_COLUMNS)).alias("latest"),
            F.max("delta").alias("replaces"),
        )
        self.deltas.append(
            self._numbered(merged_df.select("*", "latest.*").drop("latest")), label
        )

    def rows_of(self, ids: DataFrame) -> DataFrame:
        """Return the current row, including its ``delta``, for each of ``ids`` in the table.

        The lookup scans two narrow columns within the range of the ids. Ids increase over time, so
        Parquet min/max statistics let it skip data older than the oldest resent message.
        """
        min_id, max_id = ids.select(F.min("id"), F.max("id")).first()
        stored_df = self.deltas.read().filter(F.col("id").between(min_id, max_id))
        matched_df = stored_df.join(broadcast_if_small(ids), "id", "left_semi")
        latest_keys = prepare_lookup_table(
            matched_df.groupBy("id").agg(F.max("delta").alias("delta"))
        )
        return stored_df.join(latest_keys, ["id", "delta"], "left_semi")


def extract_record_keywords(records: DataFrame) -> DataFrame:
    """Extract keywords from timestamped texts, selecting only the columns the merge needs."""
    scored_df = with_scores(parse_timestamped_texts(records))
    return scored_df.select(*RECORD_KEY, "msg_time", "event_time", "keywords")


def merge_keyword_counts(table: VersionedTable, record_keywords: DataFrame) -> None:
    """Merge a batch from ``extract_record_keywords`` into the stored counts.

    Each distinct UTC date of ``msg_time`` counts as one delivery.
    """

    def upsert_counts(batch_df: DataFrame, label: str) -> None:
        mentions = batch_df.withColumn(
            "keyword", F.explode(split_keywords(batch_df.keywords))
        )
        delivery_count = F.size(F.collect_set(to_utc_date(batch_df.msg_time)))
        counts = aggregate_by_window(
            mentions,
            MINUTE_WINDOWS,
            ["keyword"],
            count=F.count("*"),
            deliveries=delivery_count,
        )
        incoming_df = staged(counts.withColumn("day", to_utc_date(counts.start)))
        affected_days = [
            day for (day,) in incoming_df.select("day").distinct().collect()
        ]
        sum_exprs = [F.sum(name).alias(name) for name in ("count", "deliveries")]
        combined_df = table.read(affected_days).unionByName(incoming_df)
        table.replace_days(
            combined_df.groupBy("day", "start", "end", "keyword").agg(*sum_exprs), label
        )

    merge_batch_idempotently(table, record_keywords, upsert_counts)


def build_message_versions(records: DataFrame) -> DataFrame:
    """Parse and score each record that has a non-null id and text."""
    scored_df = with_scores(
        drop_nulls(parse_records(records, *MESSAGE_FIELDS), "id", "text")
    )
    renamed_df = scored_df.withColumnRenamed("event_time", "createddatetimeutc")
    return renamed_df.select("id", *_LATEST_COLUMNS)


def start_counter_upsert(
    stream_job: StreamJob, record_keywords: DataFrame, table: VersionedTable
) -> None:
    """Start upserting a stream from ``extract_record_keywords`` into the keyword counter table."""
    sink = ForeachBatchSink(lambda batch_df, _: merge_keyword_counts(table, batch_df))
    stream_job.start("merged_counts", record_keywords, sink)


def start_message_upsert(
    stream_job: StreamJob, versions: DataFrame, table: CurrentMessages
) -> None:
    """Start upserting a stream from ``build_message_versions`` into the table."""
    stream_job.start(
        "merged_messages",
        versions,
        ForeachBatchSink(lambda batch_df, _: table.merge(batch_df)),
    )


@dataclass(frozen=True)
class MergedTables:
    """A source topic and the table paths to upsert it into. Best for infrequent, large batches."""

    topic: Topic
    keyword_counter: str | None = None
    current_messages: str | None = None

    def start(self, stream_job: StreamJob) -> None:
        records = self.topic.stream(stream_job.spark)
        if self.keyword_counter:
            table = get_keyword_counter_table(stream_job.spark, self.keyword_counter)
            start_counter_upsert(stream_job, extract_record_keywords(records), table)
        if self.current_messages:
            table = CurrentMessages(stream_job.spark, self.current_messages)
            start_message_upsert(stream_job, build_message_versions(records), table)


@job
def stream_counter_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the topic day by day, upserting keyword counts so that late records are included.

    Minute windows are written immediately and never finalised. ``deliveries`` is the number of
    daily deliveries that contributed to a row.
    """
    job_dir = resolve_job_folder(spark, "counter_upsert", out_dir)
    table = get_keyword_counter_table(spark, f"{job_dir}/keyword_counter")
    deliveries = split_into_daily_deliveries(
        extract_record_keywords(read_records(spark, data_dir)), job_dir
    )
    with replay_job(spark, job_dir, deliveries) as stream_job:
        start_counter_upsert(stream_job, deliveries.stream(), table)
    return table.read().drop("day")


@job
def stream_detail_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the topic day by day, upserting resends and edits into one current row per message.

    Content comes from the last record to arrive. Records without an id or text are dropped.
    Each delivery appends a delta, and the deltas are compacted at the end of the replay.
    """
    job_dir = resolve_job_folder(spark, "detail_upsert", out_dir)
    table = CurrentMessages(spark, f"{job_dir}/current_messages")
    deliveries = split_into_daily_deliveries(
        build_message_versions(read_records(spark, data_dir)), job_dir
    )
    with replay_job(spark, job_dir, deliveries) as stream_job:
        start_message_upsert(stream_job, deliveries.stream(), table)
    table.compact()
    content_columns = (
        "text",
        "author_id",
        "createddatetimeutc",
        "confidence",
        "keywords",
    )
    last_seen = F.col("msg_time").alias("last_seen")
    return table.read().select(
        "id", *content_columns, "copies", "first_seen", last_seen
    )
