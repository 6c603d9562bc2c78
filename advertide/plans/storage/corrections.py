"""Correct the stored outputs by backfilling missing event times and purging authors.

Each correction first recomputes the affected days' counts from the corrected messages and writes
the messages last. An interrupted correction can therefore be retried, and rerunning a completed
one is a no-op.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.times import (
    MINUTE,
    SECOND,
    parse_iso_timestamp,
    period_start,
    to_utc_date,
)
from advertide.operators.messages import drop_nulls, parse_values
from advertide.operators.posts import get_latest_labels
from advertide.operators.sizing import prepare_lookup_table
from advertide.operators.validation import DETAIL, QUARANTINE
from advertide.plans.storage.backfill import counter_tables, counters_of
from advertide.plans.storage.detail import daily_messages, rebuild_detail
from advertide.sinks.messages import counter_input
from advertide.sinks.reports import write_report
from advertide.sinks.versioned import Days
from advertide.sources.tables import RECORD_KEY, read_posts, read_records, read_table
from advertide.workspace import resolve_job_folder, staged


class StoredOutputs:
    """The detail and quarantine tables and the three counter tables, all partitioned by day."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.messages = daily_messages(spark, folder)
        self.counters = counter_tables(spark, folder)

    def rebuild(self, records: DataFrame) -> None:
        """Parse the records once, store them and recompute the counts for every window."""
        rebuild_detail(records, self.messages)
        self.recount(self.messages.read(), (), "rebuild")

    def recount(self, messages: DataFrame, days: Days, label: str) -> None:
        """Overwrite the counter partitions for ``days`` and for every date in ``messages``."""
        for name, counts in counters_of(counter_input(messages)).items():
            dated_counts = counts.withColumn("day", to_utc_date(counts.start))
            self.counters[name].replace_days(dated_counts, label, days)

    def counts(self, days: Days) -> dict[str, DataFrame]:
        return {name: table.read(days) for name, table in self.counters.items()}


def _collect_event_dates(messages: DataFrame) -> Days:
    return [day for (day,) in messages.select("event_date").distinct().collect()]


def _union_tables(tables: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = (df.withColumn("output", F.lit(name)) for name, df in tables.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def _with_fallback_time(messages: DataFrame) -> DataFrame:
    """Set the event time by leniently parsing ``created_at``, falling back to the arrival time.

    The ``basis`` column records which source was used.
    """
    created_at = F.col("created_at")
    is_epoch = created_at.rlike(r"\A\d{10}\z")
    candidate_times = {
        "iso": parse_iso_timestamp(created_at),
        "epoch": F.timestamp_seconds(F.when(is_epoch, created_at).cast("long")),
        "arrival": period_start(F.col("msg_time"), SECOND),
    }
    time_source = F.coalesce(
        *(
            F.when(timestamp.isNotNull(), name)
            for name, timestamp in candidate_times.items()
        )
    )
    timestamped_messages = parse_values(messages, "created_at").withColumns(
        {
            "createddatetimeutc": F.coalesce(*candidate_times.values()),
            "basis": time_source,
        }
    )
    dated_messages = timestamped_messages.withColumn(
        "event_date", to_utc_date(timestamped_messages.createddatetimeutc)
    )
    return dated_messages.select(*messages.columns, "basis")


def recover_undated_messages(outputs: StoredOutputs) -> DataFrame:
    """Move messages quarantined for a missing event time to their date partitions and return them.

    Messages are appended without rewriting those partitions. Those without an id stay quarantined.
    A message that a rebuild quarantined again is skipped if its date partition already contains it.
    """
    undated_messages = outputs.messages.read([None])
    is_recoverable = F.col("reason") == "no_event_time"
    recovered = staged(
        _with_fallback_time(
            undated_messages.filter(
                is_recoverable & (undated_messages.section == QUARANTINE)
            )
        )
    )
    if days := _collect_event_dates(recovered):
        sections = F.when(F.isnull("id"), F.lit([DETAIL, QUARANTINE])).otherwise(
            F.lit([DETAIL])
        )
        new_messages = recovered.withColumn(
            "reason", F.when(F.isnull("id"), "no_id")
        ).drop("basis")
        existing_messages = outputs.messages.read(days)
        new_messages = staged(
            new_messages.join(
                existing_messages.select(*RECORD_KEY), list(RECORD_KEY), "left_anti"
            )
        )
        new_messages = new_messages.withColumn("section", F.explode(sections))
        outputs.recount(existing_messages.unionByName(new_messages), days, "recovery")
        messages_to_write = undated_messages.filter(~is_recoverable).unionByName(
            new_messages
        )
        outputs.messages.append(
            messages_to_write, "recovery", instead_of=outputs.messages.folders([None])
        )
    return recovered


def purge_authors(outputs: StoredOutputs, authors: DataFrame) -> DataFrame:
    """Delete all records for each ``author_id`` in ``authors`` and return the affected counts.

    Only date partitions with matching records are rewritten. Superseded files are deleted if
    ``outputs`` wrote them; any others are listed by ``superseded_folders`` for their owner to delete.
    """
    author_ids = prepare_lookup_table(
        authors.select(F.col("author_id").cast("string")).distinct()
    )
    messages_to_purge = outputs.messages.read().join(
        author_ids, "author_id", "left_semi"
    )
    messages_to_purge = staged(
        messages_to_purge.drop("value", "id", "text", "author_id")
    )
    days = _collect_event_dates(messages_to_purge)
    if days:
        retained_messages = outputs.messages.read(days).join(
            author_ids, "author_id", "left_anti"
        )
        outputs.recount(retained_messages, days, "purge")
        outputs.messages.replace_days(retained_messages, "purge", days)
        outputs.messages.free_own_superseded()

    def build_keyed_counts(
        counters: dict[str, DataFrame], messages: DataFrame, count_column: str
    ) -> DataFrame:
        minute = period_start(F.col("createddatetimeutc"), MINUTE).alias("start")
        detail_counts = (
            messages.filter(messages.section == DETAIL).groupBy(minute).count()
        )
        all_counts = _union_tables({**counters, "detail": detail_counts})
        return all_counts.select(F.struct("output", "start", "keyword"), "count").toDF(
            "row", count_column
        )

    purged_counts = build_keyed_counts(
        counters_of(counter_input(messages_to_purge)), messages_to_purge, "purged"
    )
    remaining_counts = build_keyed_counts(
        outputs.counts(days), outputs.messages.read(days), "remaining"
    )
    return (
        purged_counts.join(remaining_counts, "row", "left")
        .select("row.*", "purged", "remaining")
        .fillna(0)
    )


def find_non_advertisers(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return authors who have labelled posts, none of which is currently labelled a job advert."""
    labelled_posts = drop_nulls(posts, "author_id").join(
        get_latest_labels(labels), "post_id"
    )
    authors = labelled_posts.groupBy("author_id").agg(
        F.bool_or("is_job_ad").alias("advertises")
    )
    return authors.filter(~authors.advertises).select("author_id")


@job
def quarantine_recovery_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill missing event times for quarantined messages and add them to the counters.

    The four outputs are first rebuilt from the topic. Each recovered record is returned with its
    timestamp source in ``basis`` (iso, epoch or arrival) and the final counts for its minute.
    """
    outputs = StoredOutputs(spark, resolve_job_folder(spark, "recovery", out_dir))
    outputs.rebuild(read_records(spark, data_dir))
    recovered = recover_undated_messages(outputs)

    def sum_counter(name: str) -> Column:
        counter_value = F.when(F.col("output") == name, F.col("count")).otherwise(0)
        return F.sum(counter_value).alias(f"{name}_count")

    counts = _union_tables(outputs.counts(_collect_event_dates(recovered)))
    minute_counts = counts.groupBy("start").agg(*map(sum_counter, outputs.counters))
    recovered_times = recovered.select(*RECORD_KEY, "basis", "createddatetimeutc")
    join_condition = (
        period_start(recovered_times.createddatetimeutc, MINUTE) == minute_counts.start
    )
    return recovered_times.join(
        prepare_lookup_table(minute_counts), join_condition
    ).drop("start")


@job
def author_purge_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    authors: str | None = None,
) -> DataFrame:
    """Purge the given authors from the detail table and counters, and return the affected counts.

    The four outputs are first rebuilt from the topic. ``authors`` is the path to a Parquet table of
    ``author_id``; if omitted, authors whose labelled posts are all non-adverts are purged.
    Superseded files from earlier runs are listed in the ``folders_to_erase`` report.
    """
    folder = resolve_job_folder(spark, "purge", out_dir)
    outputs = StoredOutputs(spark, folder)
    outputs.rebuild(read_records(spark, data_dir))
    if authors is None:
        labels = read_table(spark, data_dir, "post_labels")
        authors_to_purge = find_non_advertisers(read_posts(spark, data_dir), labels)
    else:
        authors_to_purge = spark.read.parquet(authors)
    affected_counts = purge_authors(outputs, authors_to_purge)
    superseded_folders = spark.createDataFrame(
        outputs.messages.superseded_folders(), "string"
    )
    write_report(
        superseded_folders.toDF("folder").coalesce(1), folder, "folders_to_erase"
    )
    return affected_counts
