"""Manage the shared directory for intermediate results and default job outputs.

Everything is stored under ``spark.checkpoint.dir``, which all executors can access, so results
that downstream steps depend on survive executor loss.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from advertide.session import is_single_machine


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared root, falling back to a local temp directory only on a single machine."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not is_single_machine(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="advertide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def resolve_job_folder(
    spark: SparkSession, name: str, out_dir: str | None = None
) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared root."""
    return out_dir or f"{get_shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and truncate its lineage, for narrow results that are read repeatedly."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame) -> DataFrame:
    """Like ``staged``, but write Parquet, for wide results that benefit from column pruning."""
    spark = df.sparkSession
    path = resolve_job_folder(spark, "staged")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
