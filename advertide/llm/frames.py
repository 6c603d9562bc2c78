"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from advertide.session import session_settings
from advertide.sources.tables import table_path
from advertide.storage import StoragePath
from advertide.workspace import resolve_job_folder, stage_as_parquet

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ROW_BATCH_SIZE = 256


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame to shared storage and clean up its upstream shuffle files."""
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return stage_as_parquet(rows)


@contextmanager
def stored_meanwhile(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``stored``, but delete the staging directory when the ``with`` block completes."""
    spark = rows.sparkSession
    staging_dir = resolve_job_folder(spark, "passing")
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(staging_dir, mode="errorifexists")
    yield spark.read.schema(rows.schema).parquet(staging_dir)
    StoragePath(spark, staging_dir).remove_folder()


def make_temp_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def align_join_key_type(rows: DataFrame, key: str, other_df: DataFrame) -> DataFrame:
    """Cast a struct join key to the exact type it has on the other side of the join.

    Spark would otherwise cast it inside the join, and shuffle again for the next step on that key.
    """
    return rows.withColumn(key, F.col(key).cast(other_df.schema[key].dataType))


def with_derived_columns(
    rows: DataFrame, value: Column, derive: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Evaluate an expensive expression once, then add or replace the columns derived from it."""
    temp_col = make_temp_column_name(rows, "value")
    return (
        rows.withColumn(temp_col, value)
        .withColumns(dict(derive(F.col(temp_col))))
        .drop(temp_col)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)`` as a single expression that evaluates ``value`` only once."""
    return F.transform(F.array(value), body)[0]


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Return a key that sorts by id and distinguishes documents with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def encode_documents(documents: DataFrame) -> DataFrame:
    """Select each row's ``document`` key and its UTF-8 encoded text as ``data``."""
    data = text_or_empty().cast("binary")
    return documents.select(document_key().alias("document"), data.alias("data"))


def join_findings(
    documents: DataFrame,
    findings: DataFrame,
    derive: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``findings`` to the documents and add or replace the columns ``derive`` returns.

    ``findings`` must have at most one row per ``document`` key. ``derive`` receives that row as a
    struct, or null for an unmatched document.
    """
    key = make_temp_column_name(documents, "document")
    findings_col = make_temp_column_name(documents, "found")
    nested_df = findings.select(
        F.col("document").alias(key),
        F.struct(*findings.drop("document").columns).alias(findings_col),
    )
    joined_df = documents.withColumn(key, document_key()).join(nested_df, key, "left")
    return joined_df.withColumns(dict(derive(F.col(findings_col)))).drop(
        key, findings_col
    )


def materialise_duplicate_key_rows(
    rows: DataFrame, key: str, occurrences: Column | int = 1
) -> DataFrame:
    """Materialise the rows whose key occurs more than once, evaluating the input only once.

    The counts are materialised too, because Spark only applies skew-join optimisation to plain
    inputs. The staged copy of the full input is deleted as soon as the result is written.
    """
    spark = rows.sparkSession
    staging_dir = resolve_job_folder(spark, "keyed")
    rows.write.parquet(staging_dir, mode="errorifexists")
    rows = spark.read.schema(rows.schema).parquet(staging_dir)

    counts_df = rows.groupBy(key).agg(F.sum(F.lit(occurrences)).alias("count"))
    duplicates_df = stored(
        rows.join(stored(counts_df.where("count > 1").select(key)), key, "left_semi")
    )
    StoragePath(spark, staging_dir).remove_folder()
    return duplicates_df


def exclusive_prefix_sum(value: Column | str, window: WindowSpec) -> Column:
    """Sum a value over the preceding rows of the window, returning 0 for the first row."""
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))


def apply_row_udf(func: Callable, return_type: str, *args: Column | str) -> Column:
    """Apply ``func`` row by row in an Arrow UDF, converting small chunks to Python at a time."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = []
        for offset in range(0, len(columns[0]), _ROW_BATCH_SIZE):
            values = (
                column.slice(offset, _ROW_BATCH_SIZE).to_pylist() for column in columns
            )
            results.append(pa.array(list(map(func, *values)), arrow_type))
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, spark_type)(*args)


def apply_text_udf(
    func: Callable[[bytes], object], return_type: str, text: Column
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each text, treating null as empty."""
    return apply_row_udf(func, return_type, F.coalesce(text.cast("binary"), F.lit(b"")))
