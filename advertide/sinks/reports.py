"""Small auxiliary job reports, such as skipped terms or test accuracy, stored as JSON Lines."""

import logging

from pyspark.sql import DataFrame, SparkSession

from advertide.storage import StoragePath

logger = logging.getLogger(__name__)


def write_report(df: DataFrame, folder: str, name: str) -> None:
    """Write this run's report under ``<folder>/reports/<name>``, preserving earlier reports."""
    report_dir = StoragePath(df.sparkSession, f"{folder}/reports/{name}")
    path = str(report_dir / f"run={len(report_dir.names()):06d}")
    df.write.json(path, ignoreNullFields=False)
    logger.info("wrote report %s to %s", name, path)


def read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the report from the latest run."""
    report_dir = StoragePath(spark, f"{folder}/reports/{name}")
    return spark.read.json(str(report_dir / report_dir.names()[-1]))
