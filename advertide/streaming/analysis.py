"""Streaming message analysis that writes a scored detail table and three counters from a topic.

::

    topic --> message store --+--> total counter
              (detail and     +--> high-confidence counter
               quarantine)    +--> keyword counter
                              +--> copy of the detail table (optional)

The topic is read, parsed and scored once. The counters stream from the store and read only three
narrow columns. Each counter has its own checkpoint and watermark.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.scores import DEFAULT_SCORE_SETTINGS, ScoreSettings
from advertide.functions.terms import DEFAULT_TERMS, TermLists
from advertide.functions.times import MINUTE, period_start
from advertide.operators.counters import (
    KEYWORD_COUNTER_SCHEMA,
    MINUTE_WINDOWS,
    WindowConfig,
    high_counter,
    keyword_counter,
    total_counter,
)
from advertide.operators.messages import decode_records, parse_records
from advertide.operators.scoring import with_scores
from advertide.operators.validation import validate_and_score
from advertide.sinks import Sink
from advertide.sinks.files import ParquetTable
from advertide.sinks.messages import MessageStore, counter_input, detail_rows
from advertide.sinks.score_settings import load_score_settings
from advertide.sources.tables import RECORD_KEY
from advertide.sources.topics import Topic, get_retained_topic
from advertide.streaming.runner import (
    STRICT_LATENESS_SETTINGS,
    StreamJob,
    create_backlog_job,
)
from advertide.workspace import resolve_job_folder

COUNTERS = {"total": total_counter, "high": high_counter, "keyword": keyword_counter}


@dataclass(frozen=True)
class Analysis:
    """Configuration for the message analysis pipeline.

    Attributes:
        topic: The topic to read.
        store: The sink for the detail and quarantine tables.
        counters: A sink for each enabled counter: ``total``, ``high`` and ``keyword``.
        detail_copy: An additional sink for the detail table, such as a database.
        terms: The term lists used for scoring.
        windows: The counters' window duration and allowed lateness.
        strict_lateness: Drop a record as soon as its window has closed, not one batch later.
        counters_read_topic: Have each counter read and parse the topic directly. This costs more,
            but counts are emitted one trigger interval sooner and do not depend on the store.
        score: The base score and single-topic bonus.
    """

    topic: Topic
    store: MessageStore
    counters: Mapping[str, Sink] = field(default_factory=dict)
    detail_copy: Sink | None = None
    terms: TermLists = DEFAULT_TERMS
    windows: WindowConfig = MINUTE_WINDOWS
    strict_lateness: bool = False
    counters_read_topic: bool = False
    score: ScoreSettings = DEFAULT_SCORE_SETTINGS

    def __post_init__(self) -> None:
        if unknown := self.counters.keys() - COUNTERS.keys():
            raise ValueError(
                f"unknown counters {sorted(unknown)}; choose from {list(COUNTERS)}"
            )

    def start(self, run: StreamJob) -> None:
        """Start a streaming query in ``run`` for each configured output."""
        records = self.topic.stream(run.spark)
        messages = validate_and_score(
            decode_records(records), RECORD_KEY, self.terms, self.score
        )
        run.start("detail", messages, self.store)
        run.finish_stage()

        store_stream = self.store.stream(run.spark)
        if self.counters_read_topic:
            parsed = parse_records(records, "text", "event_time")
            scored = with_scores(parsed, self.terms, self.score)
        else:
            scored = counter_input(store_stream)
        settings = STRICT_LATENESS_SETTINGS if self.strict_lateness else {}
        for name, sink in self.counters.items():
            run.start(name, COUNTERS[name](scored, self.windows), sink, settings)
        if self.detail_copy:
            run.start("detail_copy", detail_rows(store_stream), self.detail_copy)


class AnalysisFolder:
    """An analysis that stores all of its tables and checkpoints in one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self.store = MessageStore(f"{folder}/messages")
        self.counters = {
            name: ParquetTable(f"{folder}/{name}_counter") for name in COUNTERS
        }

    def catch_up(
        self,
        topic: Topic,
        with_counters: bool = True,
        score: ScoreSettings = DEFAULT_SCORE_SETTINGS,
    ) -> None:
        """Process the records added since the last run, then stop all queries."""
        with create_backlog_job(self._spark, self._folder) as run:
            counters = self.counters if with_counters else {}
            Analysis(topic, self.store, counters, score=score).start(run)

    def counter_rows(self) -> DataFrame:
        """Union the three counter tables, with the counter name in the ``output`` column."""
        tables = (
            table.read(self._spark, KEYWORD_COUNTER_SCHEMA).withColumn(
                "output", F.lit(name)
            )
            for name, table in self.counters.items()
        )
        return reduce(DataFrame.unionByName, tables)

    def overview(self) -> DataFrame:
        """Return all counter rows, plus the detail row count per minute of event time."""
        minute = period_start(F.col("createddatetimeutc"), MINUTE).alias("start")
        detail_counts = self.store.detail(self._spark).groupBy(minute).count()
        combined = self.counter_rows().unionByName(
            detail_counts.withColumn("output", F.lit("detail")),
            allowMissingColumns=True,
        )
        return combined.select("output", "start", "keyword", "count")


@job
def message_analysis_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    score_from: str | None = None,
) -> DataFrame:
    """Run the full analysis on the topic's backlog and summarise the four output tables.

    Returns all counter rows, plus the detail row count per minute of event time. To run
    continuously or write to a database, use ``Analysis`` or a settings file. ``score_from`` is the
    output folder of a ``score_tuning_job`` to load score settings from.
    """
    analysis = AnalysisFolder(spark, resolve_job_folder(spark, "analysis", out_dir))
    analysis.catch_up(
        get_retained_topic(data_dir), score=load_score_settings(spark, score_from)
    )
    return analysis.overview()


@job
def stream_detail_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    score_from: str | None = None,
) -> DataFrame:
    """Score and tag every message that has text, and append it to the detail table.

    Late and duplicate records are included. Records without text are quarantined. ``score_from``
    is the output folder of a ``score_tuning_job`` to load score settings from.
    """
    analysis = AnalysisFolder(spark, resolve_job_folder(spark, "detail", out_dir))
    score = load_score_settings(spark, score_from)
    analysis.catch_up(get_retained_topic(data_dir), with_counters=False, score=score)
    return analysis.store.detail(spark)


@job
def stream_reject_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid records with a reason, exposing bad input without failing the stream.

    Returns the quarantine table. Rows that are not ``rejected`` are also written to the detail
    table.
    """
    analysis = AnalysisFolder(spark, resolve_job_folder(spark, "quarantine", out_dir))
    analysis.catch_up(get_retained_topic(data_dir), with_counters=False)
    return analysis.store.quarantine(spark)
