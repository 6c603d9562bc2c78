"""Input tables, stored as ``<name>.parquet`` files or directories under one data directory."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from advertide.storage import StoragePath

SCHEMAS = {
    "posts": """
        post_id bigint, author_id bigint, created_at timestamp, text string, lang string,
        source string,
        entities struct<
            hashtags: array<struct<start_pos: int, end_pos: int, tag: string>>,
            urls: array<struct<
                start_pos: int, end_pos: int, url: string, expanded_url: string,
                display_url: string, images: array<struct<url: string, width: int, height: int>>,
                status: int, title: string, description: string, unwound_url: string>>>,
        geo struct<coordinates: struct<kind: string, coordinates: array<double>>, place_id: string>
    """,
    "topic_records": """
        msg_offset bigint, msg_partition int, topic string, msg_key binary, msg_value binary,
        msg_time timestamp, msg_time_type int
    """,
    "feed_lines": "line_id bigint, connection_id bigint, received_at timestamp, line_bytes binary",
    "feed_connections": """
        connection_id bigint, collector_id bigint, opened_at timestamp, closed_at timestamp,
        http_status int, error_text string
    """,
    "post_labels": """
        label_id bigint, post_id bigint, labeled_at timestamp, is_job_ad boolean, job_family string
    """,
    "committed_rules": "rule_id bigint, account_id bigint, rule_text string, rule_tag string",
    "rule_lines": "account_id bigint, line_no bigint, line_text string",
    "watch_terms": "term_id bigint, list_name string, category string, term string",
}

RECORD_KEY = ("msg_partition", "msg_offset")

RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": "true"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], *columns: str
) -> DataFrame:
    """Create a small DataFrame of literals that is inlined in the plan, avoiding Python workers."""
    return spark.createDataFrame(pa.table(list(zip(*rows, strict=True)), names=columns))


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Read a Parquet file, or a directory that receives new files, as a stream."""
    source = StoragePath(spark, path).as_stream_source()
    return spark.readStream.schema(schema).options(**options).parquet(source)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream with its declared schema."""
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the post archive, which may contain exact duplicate rows."""
    return read_table(spark, data_dir, "posts")


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the retained records of the message topic."""
    return read_table(spark, data_dir, "topic_records")
