"""Size checks that guard broadcasts of variable-size data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from advertide.workspace import staged

BROADCAST_THRESHOLD_BYTES = 32 * 2**20

_BYTES_PER_FIELD = 16


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size in bytes. Triggers an action, so stage expensive inputs first."""
    row_size = F.lit(_BYTES_PER_FIELD * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType | ArrayType | StructType):
            row_size += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return df.select(F.sum(row_size)).first()[0] or 0


def broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``df`` fits in ``max_bytes``; larger inputs use a shuffle join."""
    return F.broadcast(df) if estimate_size_bytes(df) <= max_bytes else df


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Prepare a derived table for a join whose other side may have skewed keys.

    The table is materialized, and broadcast if small enough. Otherwise, materializing it makes it
    a direct join input, which Spark requires to apply its skew join optimization.
    """
    return broadcast_if_small(staged(df))
