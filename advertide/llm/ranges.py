"""Utilities for merging half-open byte or word ranges and removing them from text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advertide.llm.frames import let

RANGES_SCHEMA = "array<struct<start: int, stop: int>>"

# The whitespace characters that ``bytes.split`` splits on, for use in a regex character class.
WHITESPACE = r"\x20\x09-\x0D"


def merge_ranges(ranges: DataFrame, key: str) -> DataFrame:
    """Merge overlapping or adjacent (start, stop) rows into a sorted ``ranges`` array per key."""
    window = Window.partitionBy(key).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = F.coalesce(F.col("start") > prev_max_stop, F.lit(True))
    merged = (
        ranges.withColumn("opens", is_run_start)
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy(key, "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    )
    return merged.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("ranges")
    )


def ranges_or_empty(ranges: Column) -> Column:
    return F.coalesce(ranges, F.array().cast(RANGES_SCHEMA))


def covered(ranges: Column) -> Column:
    """Return the total length of the given disjoint ranges."""
    return F.aggregate(
        ranges, F.lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )


def remove_byte_ranges(data: Column, ranges: Column) -> Column:
    """Remove the bytes in ``ranges``, which must be sorted and disjoint."""

    def slice_bytes(start: Column, length: Column) -> Column:
        return F.substring(data, start, length).cast("string")

    return _concat_gaps(ranges, F.length(data), slice_bytes).cast("binary")


def remove_word_ranges(text: Column, ranges: Column, separators: str) -> Column:
    """Remove the words in sorted, disjoint ``ranges``, along with their trailing separators.

    ``separators`` is a regex character class without the enclosing brackets.
    """

    def join_remaining_words(words: Column) -> Column:
        def slice_words(start: Column, length: Column) -> Column:
            return F.array_join(F.slice(words, start, length), "")

        return _concat_gaps(ranges, F.size(words), slice_words)

    prefix = F.regexp_extract(text, f"^[{separators}]*", 0)
    words = F.regexp_extract_all(text, F.lit(f"[^{separators}]+[{separators}]*"), 0)
    return F.when(
        F.size(ranges) > 0, F.concat(prefix, let(words, join_remaining_words))
    ).otherwise(text)


def _concat_gaps(
    ranges: Column, size: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Concatenate ``slice_fn(start, length)`` for each gap around the ranges. Starts are 1-based."""

    def slice_gap_before(span: Column, index: Column) -> Column:
        prev_stop = F.coalesce(F.get(ranges, index - 1).stop, F.lit(0))
        return slice_fn(prev_stop + 1, span.start - prev_stop)

    sentinel = F.struct(size.alias("start"), size.alias("stop"))
    return F.array_join(
        F.transform(F.array_append(ranges, sentinel), slice_gap_before), ""
    )
