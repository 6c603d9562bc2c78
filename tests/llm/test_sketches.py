"""Tests that SketchFilter keeps all aligned seed occurrences and few others, on synthetic text."""

import numpy as np
import pytest

from advertide.llm.passages import Matcher
from advertide.llm.sketches import SketchFilter, to_sketch_symbols
from advertide.llm.sliding import mark_run_starts
from tests.llm.corpus import words
from tests.llm.test_screening import SeedOccurrences, make_mutated_fragments


def filter_candidates(occurrences: SeedOccurrences, batch_size: int) -> np.ndarray:
    is_new_seed = mark_run_starts(occurrences.seeds)
    all_indices = np.arange(len(occurrences.seeds))
    is_new_doc = is_new_seed | mark_run_starts(occurrences.documents)
    sketch_filter = SketchFilter(
        occurrences.matcher,
        to_sketch_symbols(occurrences.contexts),
        is_new_seed,
        is_new_doc,
    )
    return sketch_filter.promising(all_indices, all_indices, batch_size)


@pytest.mark.parametrize(
    ("identity", "at_once"), [(0.8, 4096), (0.8, 5), (0.6, 50), (1.0, 50)]
)
def test_keeps_all_aligned_occurrences(identity, at_once):
    occurrences = SeedOccurrences(
        make_mutated_fragments(40), Matcher(12, identity, seed_words=3)
    )
    aligned_pairs = np.array(list(occurrences.aligning()))
    assert (
        len(aligned_pairs)
        and filter_candidates(occurrences, at_once)[aligned_pairs].all()
    )


@pytest.mark.parametrize(
    ("in_source", "in_copy"), [(["x"], ["y"]), (["x"], []), ([], ["y"])]
)
def test_keeps_passage_with_edit_after_every_four_words(in_source, in_copy):
    shared = words(53 if not in_copy else 41, "shared")
    source, copy = shared[:5], shared[:5]
    for pos in range(5, len(shared), 4):
        source += in_source + shared[pos : pos + 4]
        copy += in_copy + shared[pos : pos + 4]
    occurrences = SeedOccurrences([source, copy], Matcher())
    aligned_pairs = np.array(list(occurrences.aligning()))
    assert (
        len(aligned_pairs) and filter_candidates(occurrences, 4096)[aligned_pairs].all()
    )


def test_filters_out_documents_sharing_only_a_short_line():
    line = words(12, "line")
    texts = [[*words(30, i), *line, *words(30, -i)] for i in range(1, 401)]
    occurrences = SeedOccurrences([*texts, texts[7]], Matcher())
    assert set(occurrences.documents[filter_candidates(occurrences, 128)]) == {7, 400}


@pytest.mark.parametrize("share", [0, 0.1, 0.6, 1])
def test_agreeing_returns_only_occurrences_with_matching_prefixes(share):
    rng, count = np.random.default_rng(1), 300
    seeds = np.arange(count) // 70
    doc_ids = np.arange(count) // 3
    lookahead = rng.integers(2**32, size=(3, 6), dtype=np.uint32)
    lookahead = lookahead[rng.integers(3, size=(count, 6)), np.arange(6)]
    prefix_ends = rng.integers(2, 6, size=count)
    copies, sources = (np.flatnonzero(rng.random(count) < share) for _ in range(2))
    expected_pairs = [
        (copy_idx, source_idx)
        for copy_idx in copies
        for source_idx in sources[
            (seeds[sources] == seeds[copy_idx]) & (doc_ids[sources] < doc_ids[copy_idx])
        ]
        if (lookahead[copy_idx] == lookahead[source_idx])[
            : prefix_ends[copy_idx] + 1
        ].all()
    ]
    is_new_seed = mark_run_starts(seeds)
    sketches = np.zeros((count, 9), np.uint8)
    sketch_filter = SketchFilter(
        Matcher(), sketches, is_new_seed, is_new_seed | mark_run_starts(doc_ids)
    )
    for side, matched in enumerate(
        sketch_filter.agreeing(copies, sources, lookahead, prefix_ends)
    ):
        assert matched.tolist() == sorted({pair[side] for pair in expected_pairs})
