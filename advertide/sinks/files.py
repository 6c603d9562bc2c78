"""Parquet tables with idempotent writes, safe for batch replays and job reruns."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from advertide.storage import StoragePath

# Parquet tries dictionary encoding by default, which is wasted on high-cardinality columns.
PARQUET_OPTIONS = {
    f"parquet.enable.dictionary#{column}": "false"
    for column in (
        "value",
        "msg_value",
        "text",
        "id",
        "post_id",
        "msg_offset",
        "fingerprint",
    )
}

_BATCH_PREFIX = "batch_id="


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    return spark.createDataFrame([], schema).limit(0)


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table, returning an empty DataFrame if the path does not exist."""
    if not StoragePath(spark, path).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def write_if_absent(df: DataFrame, target: StoragePath, *partition_by: str) -> bool:
    """Write a Parquet directory unless it already exists, and return whether it was written.

    Rows are written to a hidden staging directory and then renamed, so the write is atomic.
    """
    if target.exists():
        return False
    staging_path = target.draft()
    df.write.options(**PARQUET_OPTIONS).partitionBy(*partition_by).parquet(
        str(staging_path)
    )
    staging_path.move_to(target)
    return True


@dataclass(frozen=True)
class ParquetTable:
    """An append-only table. Spark's file sink log exposes each batch to readers exactly once."""

    path: str
    partition_by: tuple[str, ...] = ()

    def writer(self, df: DataFrame) -> DataStreamWriter:
        writer = df.writeStream.format("parquet").options(
            path=self.path, **PARQUET_OPTIONS
        )
        return writer.partitionBy(*self.partition_by)

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        return read_parquet(spark, self.path, schema)


@dataclass(frozen=True)
class BatchedTable:
    """A table with one ``batch_id`` partition per micro-batch, left unchanged on replay.

    Unlike ``ParquetTable`` it needs no file sink log, so it works with any Parquet reader and
    supports update mode. It is tied to a single checkpoint, which assigns the batch ids.
    """

    path: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        partition_path = (
            StoragePath(df.sparkSession, self.path) / f"{_BATCH_PREFIX}{batch_id}"
        )
        if not write_if_absent(df, partition_path):
            # A replayed batch must still be executed so that its state is committed.
            df.write.format("noop").mode("append").save()

    def batch_ids(self, spark: SparkSession) -> list[int]:
        names = StoragePath(spark, self.path).names()
        return sorted(int(name.removeprefix(_BATCH_PREFIX)) for name in names)

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.foreachBatch(self.append)

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        return read_parquet(spark, self.path, schema).drop("batch_id")
