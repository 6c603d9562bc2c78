"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "document key data value count start stop source_id anchor seed label statistics part digest "
    "_document _value _found _hits _number _lot _block _plan _draw a.b Ranges"
).split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü va we xi yo zu".split()


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count: int, seed: object) -> str:
    """Generate `count` random words, grouped into sentences of up to nine words."""
    tokens = words(count, seed)
    return " ".join(
        f"{' '.join(tokens[i : i + 9]).capitalize()}." for i in range(0, count, 9)
    )


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(result: Sequence) -> None:
    assert result and all(
        row[name] == name for row in result for name in CONFLICTING_COLUMNS
    )


def positions_to_ranges(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal half-open ranges."""
    covered = set(positions)
    starts = sorted(pos for pos in covered if pos - 1 not in covered)
    stops = sorted(pos + 1 for pos in covered if pos + 1 not in covered)
    return list(zip(starts, stops, strict=True))
