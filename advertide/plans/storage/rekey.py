"""Republish a topic keyed by message id, so that it can be read in parallel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.operators.messages import parse_records
from advertide.operators.sequences import with_row_numbers
from advertide.sinks.versioned import stored_as
from advertide.sources.tables import RECORD_KEY, read_table
from advertide.workspace import resolve_job_folder

_ARRIVAL_ORDER = ("msg_time", *RECORD_KEY)


def rekey_records(records: DataFrame, num_partitions: int = 16) -> DataFrame:
    """Rekey records by message id, adding their ``source_partition`` and ``source_offset``.

    Records are hash-partitioned by id, or by record key if the id is null, and offsets are assigned
    in arrival order. The only shuffle range-partitions by arrival order, so parallelism is not
    limited by the small number of topic partitions or by a skewed id.
    """
    keyed_df = parse_records(records.repartitionByRange(*_ARRIVAL_ORDER), "id")
    key_hash = F.when(F.isnotnull("id"), F.xxhash64("id")).otherwise(
        F.xxhash64(*RECORD_KEY)
    )
    assigned_df = keyed_df.select(
        *records.columns,
        "id",
        F.pmod(key_hash, F.lit(num_partitions)).cast("int").alias("new_partition"),
    )
    return with_row_numbers(
        assigned_df, "new_offset", _ARRIVAL_ORDER, ["new_partition"]
    ).select(
        F.col("new_offset").alias("msg_offset"),
        F.col("new_partition").alias("msg_partition"),
        "topic",
        F.col("id").cast("binary").alias("msg_key"),
        "msg_value",
        "msg_time",
        "msg_time_type",
        F.col("msg_partition").alias("source_partition"),
        F.col("msg_offset").alias("source_offset"),
    )


@job
def topic_rekey(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Republish the topic over 16 partitions by message id; return the old-to-new offset mapping.

    Payloads are unchanged, duplicates of a message share a partition, and each partition preserves
    arrival order.
    """
    path = f"{resolve_job_folder(spark, 'rekey', out_dir)}/topic"
    records = rekey_records(read_table(spark, data_dir, "topic_records"))
    return stored_as(records, path, "rekey").select(
        F.col("source_partition").alias("msg_partition"),
        F.col("source_offset").alias("msg_offset"),
        F.col("msg_key").cast("string").alias("key"),
        F.col("msg_value").cast("string").alias("value"),
        F.col("msg_partition").alias("new_partition"),
        F.col("msg_offset").alias("new_offset"),
    )
