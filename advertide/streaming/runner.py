"""Start, monitor and stop the streaming queries that make up one job."""

import logging
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from types import TracebackType
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from advertide.functions.times import MILLISECOND
from advertide.operators.watermarks import STREAM_TIME_OFFSET
from advertide.session import is_single_machine, session_settings
from advertide.sinks import Sink
from advertide.sinks.files import ParquetTable
from advertide.storage import StoragePath
from advertide.workspace import resolve_job_folder

logger = logging.getLogger(__name__)

LIVE_TRIGGER_INTERVAL = "5 seconds"

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# For queries that keep state per message, author or link, which does not fit on the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Spark filters late rows by the previous batch's watermark; this makes it use the current one.
STRICT_LATENESS_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}

# Merge session windows within each partition before the shuffle, so that a skewed key with a
# third of the traffic shuffles a few sessions instead of all its rows.
LOCAL_SESSION_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

# The default checkpoint file manager spawns several processes for every rename on a local disk.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_POLL_SECONDS = 1
_REPLAY_TRIGGER_INTERVAL = "0 seconds"


class StreamJob:
    """A group of streaming queries with a shared lifecycle, each with its own checkpoint.

    Exiting a ``with`` block waits for the job. A live job triggers every ``interval`` and ends as
    soon as any query stops. Otherwise each query processes the backlog available when it starts.
    A failure stops all queries and is re-raised, and a rerun resumes each from its checkpoint.

    ``state_partitions`` is fixed by a query's first run. It defaults to the session's shuffle
    partitions, capped at the number of cores when running on a single machine.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        live: bool = False,
        interval: str = LIVE_TRIGGER_INTERVAL,
        state_partitions: int | None = None,
    ) -> None:
        self.spark = spark
        self.live = live
        self.outputs: dict[str, StreamingQuery] = {}
        self._logged_until: dict[str, str] = {}
        self._checkpoints = checkpoint_dir
        self._trigger = {"processingTime": interval} if live else {"availableNow": True}
        self._settings = {
            _SHUFFLE_PARTITIONS_KEY: str(
                state_partitions or _get_state_partition_count(spark)
            )
        }
        if StoragePath(spark, checkpoint_dir).is_on_local_disk():
            self._settings |= _LOCAL_CHECKPOINT_SETTINGS

    def start(
        self,
        name: str,
        df: DataFrame,
        sink: Sink,
        settings: Mapping[str, str] | None = None,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start one streaming query. ``settings`` are SQL settings for this query only."""
        if name in self.outputs:
            raise ValueError(f"the job already has an output named {name!r}")
        writer = sink.writer(df).outputMode(output_mode).trigger(**self._trigger)
        writer = writer.option("checkpointLocation", f"{self._checkpoints}/{name}")
        with session_settings(self.spark, {**self._settings, **(settings or {})}):
            self.outputs[name] = writer.start()
        logger.info("started output %s as query %s", name, self.outputs[name].id)
        return self.outputs[name]

    def finish_stage(self) -> None:
        """Wait for the started queries to finish before downstream ones start. No-op when live."""
        if not self.live:
            self.wait()

    def catch_up(self) -> None:
        """Block until each query, in start order, has processed all available input."""
        for query in self.outputs.values():
            query.processAllAvailable()

    def wait(self) -> None:
        """Block until the backlog is processed or, when live, until any query terminates."""
        running = list(self.outputs.values())
        while running:
            running[0].awaitTermination(_POLL_SECONDS)
            terminated = [query for query in running if not query.isActive]
            self._log_progress()
            for query in terminated:
                query.awaitTermination()
                running.remove(query)
            if terminated and self.live:
                return

    def stop(self) -> None:
        for query in self.outputs.values():
            if query.isActive:
                query.stop()

    def _log_progress(self) -> None:
        if not logger.isEnabledFor(logging.INFO):
            return
        for name, query in self.outputs.items():
            latest = query.lastProgress
            logged_until = self._logged_until.get(name, "")
            if latest is None or latest.timestamp == logged_until:
                continue
            self._logged_until[name] = latest.timestamp
            for progress in query.recentProgress:
                if (
                    logged_until < progress.timestamp <= latest.timestamp
                    and "addBatch" in progress.durationMs
                ):
                    logger.info("%s %s", name, _format_batch_progress(progress))

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self,
        exc_type: type[BaseException] | None,
        exc_value: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        try:
            if exc_value is None:
                self.wait()
        finally:
            self.stop()


def _format_batch_progress(progress: StreamingQueryProgress) -> str:
    """Format a micro-batch's progress for logging.

    Spark counts late rows after partial aggregation, so one row may represent several records.
    """
    summary = f"batch {progress.batchId}: {progress.numInputRows} rows in {progress.batchDuration} ms"
    if not progress.stateOperators:
        return summary
    state_rows = sum(state.numRowsTotal for state in progress.stateOperators)
    late_rows = sum(
        state.numRowsDroppedByWatermark for state in progress.stateOperators
    )
    shifted_watermark = np.datetime64(
        progress.eventTime.get("watermark", "").strip("+Z"), "ms"
    )
    watermark = shifted_watermark - np.timedelta64(
        STREAM_TIME_OFFSET // MILLISECOND, "ms"
    )
    return f"{summary}, watermark {watermark}, {state_rows} rows in state, {late_rows} dropped as late"


def _get_state_partition_count(spark: SparkSession) -> int:
    num_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    if is_single_machine(spark):
        return min(num_partitions, spark.sparkContext.defaultParallelism)
    return num_partitions


def create_backlog_job(spark: SparkSession, folder: str) -> StreamJob:
    """Create a job that processes the available backlog and checkpoints under ``folder``."""
    return StreamJob(spark, f"{folder}/checkpoints")


@contextmanager
def replay_job(
    spark: SparkSession, folder: str, deliveries: Iterable[str]
) -> Iterator[StreamJob]:
    """Yield a job, then replay the deliveries in order through the queries started in the block."""
    with StreamJob(
        spark, f"{folder}/checkpoints", live=True, interval=_REPLAY_TRIGGER_INTERVAL
    ) as stream_job:
        yield stream_job
        for delivery in deliveries:
            stream_job.catch_up()
            logger.info("took delivery %s", delivery)
        stream_job.stop()


def drain_to_table(
    df: DataFrame,
    name: str,
    out_dir: str | None,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Append a stream's backlog to the table ``name`` in the job directory and read it back."""
    spark = df.sparkSession
    job_dir = resolve_job_folder(spark, name, out_dir)
    table = ParquetTable(f"{job_dir}/{name}")
    with create_backlog_job(spark, job_dir) as stream_job:
        stream_job.start(name, df, table, settings)
    return table.read(spark, df.schema)
