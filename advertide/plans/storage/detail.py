"""Rebuild the date-partitioned detail table and rescore it with new terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.scores import DEFAULT_SCORE_SETTINGS, ScoreSettings, is_high
from advertide.functions.terms import DEFAULT_TERMS, TermLists
from advertide.functions.times import to_utc_date
from advertide.operators.messages import decode_records
from advertide.operators.validation import (
    DETAIL,
    DETAIL_COLUMNS,
    VERDICT_COLUMNS,
    validate_and_score,
)
from advertide.operators.watch_lists import get_valid_terms, with_list_scores
from advertide.sinks.messages import RECORD_ORIGIN
from advertide.sinks.score_settings import load_score_settings
from advertide.sinks.versioned import VersionedTable
from advertide.sources.tables import RECORD_KEY, read_records, read_table
from advertide.workspace import resolve_job_folder

_ORIGIN_COLUMNS = {**RECORD_ORIGIN, "msg_time": "timestamp"}
_STORED_COLUMNS = {
    **_ORIGIN_COLUMNS,
    **DETAIL_COLUMNS,
    **VERDICT_COLUMNS,
    "event_date": "date",
}


def daily_messages(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of detail and quarantine rows, partitioned by ``event_date``, ``section``."""
    schema = ", ".join(map(" ".join, _STORED_COLUMNS.items()))
    return VersionedTable(
        spark, f"{folder}/daily_messages", schema, ["event_date", "section"]
    )


def rebuild_detail(
    records: DataFrame,
    table: VersionedTable,
    terms: TermLists = DEFAULT_TERMS,
    score: ScoreSettings = DEFAULT_SCORE_SETTINGS,
) -> None:
    """Write the detail and quarantine tables in one pass, overwriting the affected date partitions.

    Records arrive roughly in time order, so each task writes few dates and no shuffle is needed.
    Records without an event time are upserted by record key into the null-date partition.
    """
    messages = validate_and_score(
        decode_records(records), list(_ORIGIN_COLUMNS), terms, score
    )
    dated_messages = messages.withColumn(
        "event_date", to_utc_date(messages.createddatetimeutc)
    )
    retained_undated = table.read([None]).join(
        records.select(*RECORD_KEY), list(RECORD_KEY), "left_anti"
    )
    table.replace_days(dated_messages.unionByName(retained_undated), "rebuild", [None])


def read_detail(table: VersionedTable) -> DataFrame:
    """Read the detail table, which holds a scored row for every record with text."""
    return (
        table.read()
        .filter(F.col("section") == DETAIL)
        .drop("msg_time", *VERDICT_COLUMNS)
    )


def rescore_detail(table: VersionedTable, terms: DataFrame) -> DataFrame:
    """Rescore the table with one list's valid terms and return rows whose classification changed.

    Texts are scanned once and no join is needed: reclassified rows are written with their old
    scores in an extra column that is hidden from readers of the table.
    """
    stored = table.read().withColumn("old", F.struct("confidence", "keywords"))
    rescored = with_list_scores(stored, terms)
    is_reclassified = is_high(rescored.old.confidence) != is_high(rescored.confidence)
    written = table.replace(
        rescored.withColumn("old", F.when(is_reclassified, rescored.old)), "rescore"
    )
    return written.filter(
        (written.section == DETAIL) & F.isnotnull("old.confidence")
    ).select(
        *RECORD_KEY,
        written.old.confidence.alias("old_confidence"),
        written.confidence.alias("new_confidence"),
        written.old.keywords.alias("old_keywords"),
        written.keywords.alias("new_keywords"),
    )


@job
def detail_enriched(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    score_from: str | None = None,
) -> DataFrame:
    """Idempotently rebuild the scored detail table from the retained topic.

    Records with text are stored partitioned by event date; the rest are quarantined.
    ``score_from`` is the output folder of a ``score_tuning_job`` to load score settings from.
    """
    table = daily_messages(spark, resolve_job_folder(spark, "detail", out_dir))
    score_settings = load_score_settings(spark, score_from)
    rebuild_detail(read_records(spark, data_dir), table, score=score_settings)
    return read_detail(table)


@job
def rescore_after_term_change(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    list_name: str = "tech_revised",
) -> DataFrame:
    """Rescore the detail table with a revised term list, and list the adverts gained and lost.

    The table is first built with the standard terms, then rescored with watch list ``list_name``.
    """
    table = daily_messages(spark, resolve_job_folder(spark, "rescore", out_dir))
    rebuild_detail(read_records(spark, data_dir), table)
    revised_terms = read_table(spark, data_dir, "watch_terms").filter(
        F.col("list_name") == list_name
    )
    return rescore_detail(table, get_valid_terms(revised_terms))
