"""Feed captures: text files with one payload per line, in ``capture_date=YYYY-MM-DD`` partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stream_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines, including keep-alives, as ``capture_date``, ``capture_file`` and ``value``."""
    lines_df = (
        spark.readStream.schema("value string, capture_date date")
        .format("text")
        .load(folder)
    )
    return lines_df.select(
        "capture_date", F.col("_metadata.file_name").alias("capture_file"), "value"
    )
