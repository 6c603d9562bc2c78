"""Compact the detail table's small files between streaming runs."""

import math
from collections import Counter, defaultdict
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.times import to_utc_date
from advertide.operators.messages import decode_records
from advertide.operators.validation import DETAIL, DETAIL_COLUMNS, validate_and_score
from advertide.sinks import ForeachBatchSink
from advertide.sinks.messages import RECORD_ORIGIN
from advertide.sinks.reports import write_report
from advertide.sinks.versioned import NO_DAY, VersionedTable, partition_of
from advertide.sources.deliveries import split_into_daily_deliveries
from advertide.sources.tables import RECORD_KEY, read_records
from advertide.streaming.runner import StreamJob, replay_job
from advertide.workspace import resolve_job_folder, staged

TARGET_FILE_BYTES = 256 * 2**20

_COLUMNS = {**RECORD_ORIGIN, **DETAIL_COLUMNS, "event_date": "date"}


def daily_detail(spark: SparkSession, folder: str) -> VersionedTable:
    schema = ", ".join(map(" ".join, _COLUMNS.items()))
    return VersionedTable(spark, f"{folder}/detail", schema, ["event_date"])


def start_daily_detail(
    run: StreamJob, records: DataFrame, table: VersionedTable
) -> None:
    """Append each micro-batch idempotently, tracking it by a label that survives compaction."""

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        if f"batch_{batch_id}" not in table.labels():
            table.append(batch, f"batch_{batch_id}")

    detail = validate_and_score(decode_records(records), RECORD_KEY).filter(
        F.col("section") == DETAIL
    )
    detail_with_date = detail.withColumn(
        "event_date", to_utc_date(detail.createddatetimeutc)
    )
    run.start(
        "daily_detail",
        detail_with_date.select(*_COLUMNS),
        ForeachBatchSink(append_batch),
    )


def _lookup_by_day(values: dict[str, int]) -> Column:
    """Look up each row's ``event_date`` partition in ``values``, defaulting to 0."""
    day = F.coalesce(F.col("event_date").cast("string"), F.lit(NO_DAY))
    lookup_map = F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))
    return F.coalesce(
        F.try_element_at(lookup_map.cast("map<string, long>"), day), F.lit(0)
    )


def count_files_per_day(table: VersionedTable) -> dict[str, int]:
    file_counts: Counter[str] = Counter()
    for folder in table.folders():
        file_counts[partition_of(folder)] += table.files_and_bytes(folder)[0]
    return file_counts


def compact(table: VersionedTable, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each date partition's folders of small files if that reduces the file count.

    The new files replace the old ones atomically. The old files are then deleted if ``table``
    wrote them; any others are listed by its ``superseded_folders``.
    """
    candidates = defaultdict(list)
    for folder in table.folders():
        num_files, size = table.files_and_bytes(folder)
        if 2 * size < num_files * target_bytes:
            candidates[partition_of(folder)].append((folder, num_files, size))

    source_folders, target_counts = [], {}
    for day, entries in candidates.items():
        folders, num_files, sizes = zip(*entries, strict=True)
        if (target_count := math.ceil(sum(sizes) / target_bytes)) < sum(num_files):
            source_folders += folders
            target_counts[day] = target_count
    if not target_counts:
        return

    offsets = dict(
        zip(target_counts, accumulate(target_counts.values(), initial=0), strict=False)
    )
    partition_id = _lookup_by_day(offsets) + F.pmod(
        F.xxhash64(*RECORD_KEY), _lookup_by_day(target_counts)
    )
    rows = table.read_folders(source_folders).repartitionById(
        sum(target_counts.values()), partition_id.cast("int")
    )
    table.append(rows, "compaction", instead_of=source_folders)
    table.free_own_superseded()


@job
def detail_compaction_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Stream the topic into a date-partitioned detail table, compacting it before the last day.

    The stream stops for compaction and resumes from its checkpoint. Returns statistics for each
    date, taken right after compaction and at the end. The ``compaction`` report has the file counts
    before and after compaction.
    """
    folder = resolve_job_folder(spark, "compaction", out_dir)
    table = daily_detail(spark, folder)
    deliveries = split_into_daily_deliveries(read_records(spark, data_dir), folder)
    with replay_job(spark, folder, deliveries.hand_over(holding_back=1)) as run:
        start_daily_detail(run, deliveries.stream(), table)

    files_before = count_files_per_day(table)
    compact(table, target_bytes)
    file_counts = {
        "files_before": _lookup_by_day(files_before),
        "compacted_files": _lookup_by_day(count_files_per_day(table)),
    }
    row_counts = (
        table.read().groupBy("event_date").agg(F.count("*").alias("compacted_rows"))
    )
    compaction_stats = staged(row_counts.withColumns(file_counts))
    write_report(compaction_stats, folder, "compaction")

    with replay_job(spark, folder, deliveries) as run:
        start_daily_detail(run, deliveries.stream(), table)
    final_stats = table.read().select(
        "event_date",
        F.lit(1).alias("final_rows"),
        F.octet_length("value").alias("final_bytes"),
    )
    combined = compaction_stats.drop("files_before").unionByName(
        final_stats, allowMissingColumns=True
    )
    sum_exprs = [F.sum(name).alias(name) for name in combined.columns[1:]]
    return combined.groupBy("event_date").agg(*sum_exprs).fillna(0)
