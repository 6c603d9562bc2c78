"""Replay retained rows into a stream in batches (deliveries) that simulate their original arrival."""

from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertide.functions.times import to_utc_date
from advertide.operators.sizing import prepare_lookup_table
from advertide.sinks.files import write_if_absent
from advertide.sources.tables import (
    RECURSIVE_LOOKUP_OPTIONS,
    RECORD_KEY,
    stream_parquet,
)
from advertide.sources.topics import FolderTopic
from advertide.storage import StoragePath


class Deliveries:
    """Rows partitioned into deliveries. Each iteration releases one delivery to ``stream``.

    Rows are partitioned in one pass without a shuffle, so a delivery's file count scales with its
    size. That pass copies the data, so include only ``RECORD_KEY`` and the columns that the stream
    needs. If the directory holds an earlier replay, that replay is resumed first, followed by any
    records it did not include.
    """

    def __init__(self, rows: DataFrame, delivery_col: Column, folder: str) -> None:
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._waiting = StoragePath(self._spark, folder) / "waiting"
        self._arrived = StoragePath(self._spark, folder) / "arrived"
        self._arrived.make_folder()
        runs = self._waiting.names()
        key_cols = list(RECORD_KEY)
        if runs:
            existing_df = self._read(self._waiting, self._arrived)
            new_keys_df = prepare_lookup_table(
                rows.select(key_cols).join(existing_df, key_cols, "left_anti")
            )
            rows = rows.join(new_keys_df, key_cols, "left_semi")
        deliveries_df = rows.withColumn("delivery", delivery_col.cast("string"))
        write_if_absent(deliveries_df, self._waiting / f"{len(runs):06d}", "delivery")

    def stream(self) -> DataFrame:
        return stream_parquet(
            self._spark, str(self._arrived), self._schema, **RECURSIVE_LOOKUP_OPTIONS
        )

    def as_topic(self) -> FolderTopic:
        """Expose the deliveries as a topic. The rows must be complete topic records."""
        return FolderTopic(str(self._arrived), options=RECURSIVE_LOOKUP_OPTIONS)

    def delivered(self) -> DataFrame:
        """Return the rows delivered so far."""
        return self._read(self._arrived)

    def __iter__(self) -> Iterator[str]:
        return self.hand_over()

    def hand_over(self, holding_back: int = 0) -> Iterator[str]:
        """Release all but the last ``holding_back`` pending deliveries, yielding each name.

        The last released delivery is yielded again first, as it may not have been fully processed.
        """
        for folder in self._arrived.names()[-1:]:
            yield unquote(folder.partition("-")[2])
        runs = self._waiting.names()
        pending = [
            (run, folder) for run in runs for folder in (self._waiting / run).names()
        ]
        for run, folder in pending[: -holding_back or None]:
            name = folder.removeprefix("delivery=")
            (self._waiting / run / folder).move_to(self._arrived / f"{run}-{name}")
            yield unquote(name)

    def _read(self, *paths: StoragePath) -> DataFrame:
        reader = self._spark.read.schema(self._schema).options(
            **RECURSIVE_LOOKUP_OPTIONS
        )
        return reader.parquet(*map(str, paths))


def split_into_daily_deliveries(rows: DataFrame, folder: str) -> Deliveries:
    """Create one delivery per UTC date of ``msg_time``, stored under the job's directory."""
    return Deliveries(rows, to_utc_date(F.col("msg_time")), f"{folder}/deliveries")
