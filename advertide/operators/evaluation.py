"""Prevent the optimizer from re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    Spark pushes a filter through ``withColumn`` by inlining the column's expression, so a filter
    on 43 terms would parse each payload 43 times. A generator blocks this predicate pushdown, and
    exploding a single-element array preserves the rows and stays in the same codegen stage.

    Extract the required fields from nested columns before chaining several of these calls:
    Spark 4.1 can fail to plan nested column pruning across a chain of generators.
    """
    return df.withColumn(name, F.explode(F.array(value)))
