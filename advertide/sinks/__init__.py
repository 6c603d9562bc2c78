"""Output sinks: Parquet tables, relational databases and the console."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


class Sink(Protocol):
    """A streaming sink. The job adds the checkpoint and trigger, and starts the writer."""

    def writer(self, df: DataFrame) -> DataStreamWriter: ...


class BatchSink(Sink, Protocol):
    """A sink that writes each micro-batch idempotently, so replays are safe."""

    def append(self, df: DataFrame, batch_id: int) -> None: ...


@dataclass(frozen=True)
class ForeachBatchSink:
    """Passes each micro-batch and its id to a callback."""

    handle: Callable[[DataFrame, int], None]

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.foreachBatch(self.handle)


@dataclass(frozen=True)
class ConsoleSink:
    """Prints the schema and then the first rows of every micro-batch, for debugging."""

    rows_shown: int = 20

    def writer(self, df: DataFrame) -> DataStreamWriter:
        df.printSchema()
        return df.writeStream.format("console").option("numRows", self.rows_shown)
