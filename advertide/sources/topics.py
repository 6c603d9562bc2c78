"""Kafka and file-backed message topics. Both can be used as streaming sources and sinks."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from advertide.sinks.files import ParquetTable
from advertide.sources.tables import SCHEMAS, stream_parquet, table_path

DEFAULT_TOPIC_NAME = "job-posts"
RECORD_SCHEMA = SCHEMAS["topic_records"]

# Maps record columns to their names in Spark's Kafka connector.
_KAFKA_COLUMNS = {
    "msg_offset": "offset",
    "msg_partition": "partition",
    "topic": "topic",
    "msg_key": "key",
    "msg_value": "value",
    "msg_time": "timestamp",
    "msg_time_type": "timestampType",
}

_CREATE_TIME = 0


class Topic(Protocol):
    """A named source and sink for records in ``RECORD_SCHEMA``."""

    name: str

    def read(self, spark: SparkSession) -> DataFrame: ...

    def stream(self, spark: SparkSession) -> DataFrame: ...

    def writer(self, df: DataFrame) -> DataStreamWriter: ...


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once writes. Requires Spark's Kafka connector."""

    servers: str
    name: str = DEFAULT_TOPIC_NAME
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def connector_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format("kafka").options(**self.connector_options())
        return from_kafka_columns(reader.option("subscribe", self.name).load())

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self.connector_options())
        return from_kafka_columns(reader.option("subscribe", self.name).load())

    def writer(self, df: DataFrame) -> DataStreamWriter:
        writer = to_kafka_columns(df).writeStream.format("kafka")
        return writer.options(**self.connector_options())


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, with exactly-once writes.

    ``options`` are passed to Spark's file stream source, for example ``maxFilesPerTrigger``.
    """

    path: str
    name: str = DEFAULT_TOPIC_NAME
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            ParquetTable(self.path).read(spark, RECORD_SCHEMA).select(*_KAFKA_COLUMNS)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(spark, self.path, RECORD_SCHEMA, **self.options)

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return ParquetTable(self.path).writer(df)


def get_retained_topic(data_dir: str) -> FolderTopic:
    """Return the ``topic_records`` table in ``data_dir`` as a topic."""
    return FolderTopic(table_path(data_dir, "topic_records"))


def stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``topic_records`` table in ``data_dir`` as a stream."""
    return get_retained_topic(data_dir).stream(spark)


def to_topic_records(
    df: DataFrame,
    topic: str,
    key: Column,
    value: Column,
    position: Column,
    sent_at: Column,
) -> DataFrame:
    """Convert rows to topic records for publishing.

    ``FolderTopic`` uses ``position`` as the offset; Kafka assigns its own.
    """
    return df.select(
        position.alias("msg_offset"),
        F.lit(0).alias("msg_partition"),
        F.lit(topic).alias("topic"),
        key.cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
        sent_at.alias("msg_time"),
        F.lit(_CREATE_TIME).alias("msg_time_type"),
    )


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to match the record schema."""
    return df.select(
        *(
            F.col(kafka_col).alias(record_col)
            for record_col, kafka_col in _KAFKA_COLUMNS.items()
        )
    )


def to_kafka_columns(records: DataFrame) -> DataFrame:
    """Convert records to the schema that Spark's Kafka sink expects."""
    sink_cols = ("topic", "msg_key", "msg_value")
    return records.select(
        *(F.col(name).alias(_KAFKA_COLUMNS[name]) for name in sink_cols)
    )
