"""Tests for removing word and byte ranges from text."""

import random
import re

from pyspark.sql import functions as F

from advertide.llm.ranges import (
    RANGES_SCHEMA,
    WHITESPACE,
    remove_byte_ranges,
    remove_word_ranges,
)
from tests.llm.corpus import positions_to_ranges, table, words

TEXT_RANGES_SCHEMA = f"text string, ranges {RANGES_SCHEMA}"


def exclude_ranges(items, ranges: list[tuple[int, int]]) -> list:
    excluded = {pos for span in ranges for pos in range(*span)}
    return [item for pos, item in enumerate(items) if pos not in excluded]


def test_word_and_byte_range_removal_matches_brute_force(spark):
    rng, rows = random.Random(1), []
    for count in list(range(12)) * 8:
        delimited_words = (
            word + rng.choice([" ", "\n\t"]) for word in words(count, len(rows))
        )
        ranges = positions_to_ranges(pos for pos in range(count) if rng.random() < 0.5)
        rows.append((" " + "".join(delimited_words), ranges))
    df = table(spark, rows, TEXT_RANGES_SCHEMA)
    result = df.select(
        remove_word_ranges(df.text, df.ranges, WHITESPACE),
        remove_byte_ranges(df.text.cast("binary"), df.ranges),
    )
    for (text, ranges), (word_result, byte_result) in zip(
        rows, result.collect(), strict=True
    ):
        assert word_result == " " + "".join(
            exclude_ranges(re.findall(r"\S+\s*", text), ranges)
        )
        assert byte_result == bytes(exclude_ranges(text.encode(), ranges))


def test_handles_null_empty_and_long_texts_with_many_ranges(spark):
    alternating_ranges = [(pos, pos + 1) for pos in range(0, 400_000, 2)]
    df = table(
        spark,
        [(None, []), ("", []), ("go stay " * 200_000, alternating_ranges)],
        TEXT_RANGES_SCHEMA,
    )
    result = df.select(
        remove_word_ranges(F.col("text"), F.col("ranges"), WHITESPACE)
    ).collect()
    assert [text for (text,) in result] == [None, "", "stay " * 200_000]
