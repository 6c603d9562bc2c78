"""Tests for suffix arrays and exact substring deduplication, checked against brute force."""

import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from advertide.llm.queries import exact_repeat_removal
from advertide.llm.repeats import ExactSubstringDeduplicator, cut_pieces
from advertide.llm.suffix_array import build_plcp_array, build_suffix_array
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    positions_to_ranges,
    with_conflicting_columns,
)


def brute_force_remove_repeats(
    texts: list[str | None], length: int
) -> list[tuple[list, bytes]]:
    """Return the removed ranges and the remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(data[pos : pos + length]) for pos in range(len(data) - length + 1)]
        for data in encoded_texts
    ]
    counts = Counter(window_hash for hashes in window_hashes for window_hash in hashes)
    results = []
    for data, hashes in zip(encoded_texts, window_hashes, strict=True):
        start_ranges = positions_to_ranges(
            pos for pos, window_hash in enumerate(hashes) if counts[window_hash] > 1
        )
        removed = {
            pos for start, end in start_ranges for pos in range(start, end + length - 1)
        }
        results.append(
            (
                positions_to_ranges(removed),
                bytes(byte for pos, byte in enumerate(data) if pos not in removed),
            )
        )
    return results


def assert_matches_brute_force(result: list, length: int) -> None:
    expected = brute_force_remove_repeats([row.text for row in result], length)
    assert [
        (list(map(tuple, row.removed_ranges)), row.kept) for row in result
    ] == expected


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 6))
@example([2, 1, 2, 2, 1, 2, 1, 2, 2, 1, 2, 2, 1], 40)
@example(random.Random(1).choices(range(1, 30), k=1200), 2)
def test_suffix_and_plcp_arrays_match_brute_force(pattern, repeats):
    symbols = [*pattern * repeats, 0]
    text = np.array(symbols, np.uint16)
    suffix_array = sorted(range(len(symbols)), key=lambda pos: symbols[pos:])
    assert build_suffix_array(text).tolist() == suffix_array
    lcp = [
        len(commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_plcp_array(text, np.array(suffix_array))[suffix_array].tolist() == [
        0,
        *lcp,
    ]


@pytest.mark.parametrize(
    "text", [prose(60_000, 1), "ab" * 3000], ids=["prose", "periodic"]
)
def test_chunks_are_bounded_and_cover_each_window_once(text):
    chunks = cut_pieces(text.encode(), length=400, choices=300)
    starts = [
        pos for *_, start, size in chunks for pos in range(start, start + size - 399)
    ]
    assert starts == list(range(len(text.encode()) - 399))
    assert max(size for *_, size in chunks) < 1500 and len(chunks) < len(text) / 100


def test_removes_dense_repeats_across_shards(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab\0é", k=rng.randint(0, 150))) for _ in range(80)]
    result = (
        ExactSubstringDeduplicator(9, shard_bytes=4000)
        .remove(documents(spark, enumerate(texts)))
        .collect()
    )
    assert_matches_brute_force(result, 9)
    assert any(len(row.removed_ranges) > 2 and row.kept for row in result)


def test_skewed_anchors_are_rechunked_recursively(spark, monkeypatch):
    choices_per_level = []
    original_method = ExactSubstringDeduplicator._repeated_ranges

    def spy_repeated_ranges(self, texts, choices):
        choices_per_level.append(choices)
        return original_method(self, texts, choices)

    monkeypatch.setattr(
        ExactSubstringDeduplicator, "_repeated_ranges", spy_repeated_ranges
    )
    shared_texts = [prose(55, "too short"), prose(90, "long enough")]
    texts = [
        f"{prose(70, n)}{n}{shared_texts[n % 2]}{n}{prose(70, -n)}"
        for n in range(1, 41)
    ]
    result = (
        ExactSubstringDeduplicator(shard_bytes=2000)
        .remove(documents(spark, enumerate(texts)))
        .collect()
    )
    assert_matches_brute_force(result, 400)
    assert choices_per_level == [300, 15, 1]


def test_handles_edge_case_rows(spark):
    exact_text, short_text, split_text = (
        prose(99, n).encode("ascii", "ignore").decode()[:400] for n in range(3)
    )
    rows = [
        *[(1, None), (2, ""), (3, "z" * 400), (4, "y" * 401)],
        *[(5, f"<{exact_text}>"), (None, f"{prose(60_000, 9)}[{exact_text}]")],
        *[(6, f"<{short_text[1:]}>"), (6, f"[{short_text[1:]}]")],
        *[(7, split_text[:200]), (8, split_text[200:]), (9, split_text)],
        *[(10, prose(80, "repeated row"))] * 2,
    ]
    result = (
        ExactSubstringDeduplicator()
        .remove(with_conflicting_columns(documents(spark, rows)))
        .collect()
    )
    assert_matches_brute_force(result, 400)
    trimmed_row_counts = Counter(row.doc_id for row in result if row.removed_ranges)
    assert len(result) == len(rows) and trimmed_row_counts == {
        4: 1,
        5: 1,
        None: 1,
        10: 2,
    }
    assert_conflicting_columns_preserved(result)
    assert ExactSubstringDeduplicator().remove(documents(spark, [])).isEmpty()


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    report = exact_repeat_removal(spark, sample_dir).join(docs_df, "doc_id").collect()
    expected = brute_force_remove_repeats([row.text for row in report], 400)
    for row, (ranges, remaining_bytes) in zip(report, expected, strict=True):
        assert (row.n_bytes - row.n_removed, row.n_spans) == (
            len(remaining_bytes),
            len(ranges),
        )
        assert row.kept_sha256 == hashlib.sha256(remaining_bytes).hexdigest()
