"""Match texts against a table of terms, at a cost independent of the number of terms.

Testing terms one by one scans each text once per term. This module scans it once with an
Aho-Corasick automaton in an Arrow UDF, without a shuffle.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from advertide.operators.kernels import find_matching_entries
from advertide.operators.sizing import estimate_size_bytes
from advertide.workspace import staged, stage_as_parquet

# Every Python worker builds an automaton, which uses tens of times the memory of its terms.
TERM_BYTES_PER_PASS = 4 * 2**20


def with_matching_entries(
    df: DataFrame,
    entries: DataFrame,
    whole_words: bool = False,
    bytes_per_pass: int = TERM_BYTES_PER_PASS,
) -> DataFrame:
    """Add ``found``, a sorted array of entries whose ``term`` occurs in the lower-cased ``text``.

    Terms must be lower case and non-empty. The size of the entries is checked before broadcasting.
    Above ``bytes_per_pass`` they are split into chunks, and the texts are scanned once per chunk.
    """
    entries = staged(entries)
    num_passes = math.ceil(estimate_size_bytes(entries) / bytes_per_pass)
    searched = df.withColumn("found", F.array().cast(ArrayType(entries.schema)))
    for pass_index in range(num_passes):
        if pass_index:
            searched = stage_as_parquet(searched)
        chunk = entries.filter(
            F.pmod(F.xxhash64(*entries.columns), F.lit(num_passes)) == pass_index
        )
        searched = searched.withColumn(
            "found", F.concat("found", _build_search_column(chunk, whole_words))
        )
    return searched.withColumn("found", F.sort_array("found"))


def _build_search_column(entries: DataFrame, whole_words: bool) -> Column:
    broadcast_entries = entries.sparkSession.sparkContext.broadcast(entries.toArrow())

    @F.arrow_udf(ArrayType(entries.schema.toNullable()))
    def search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return find_matching_entries(texts, broadcast_entries.value, whole_words)

    return search(F.lower("text"))
