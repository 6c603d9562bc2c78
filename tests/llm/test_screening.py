"""Tests that CandidateFilter keeps all aligned pairs with few false positives, on synthetic text."""

import random
from collections.abc import Iterator

import numpy as np
import pytest

from advertide.llm.chaining import align_chain
from advertide.llm.passages import Matcher
from advertide.llm.screening import CandidateFilter
from advertide.llm.sliding import mark_run_starts, hash_windows, hash_words
from tests.llm.corpus import words


class SeedOccurrences:
    """Seed occurrences in the given texts, sorted by seed, document and word position."""

    def __init__(
        self, texts: list[list[str]], matcher: Matcher, share: float = 1
    ) -> None:
        self.matcher = matcher
        self.side = 2 * matcher.min_words
        rows = []
        rng = random.Random(1)
        width = 2 * self.side + matcher.seed_words
        for doc_id, text in enumerate(texts):
            hashes = hash_words([word.encode() for word in text])
            padded = np.pad(hashes.astype(np.uint32), self.side)
            for pos, seed in enumerate(hash_windows(hashes, matcher.seed_words)):
                if rng.random() < share:
                    rows.append((seed, doc_id, pos, padded[pos : pos + width]))
        self.seeds, self.documents, self.word, self.contexts = map(
            np.array, zip(*sorted(rows))
        )

    def screened(self, batch_size: int) -> list[tuple[int, int]]:
        is_new_seed = mark_run_starts(self.seeds)
        all_indices = np.arange(len(self.seeds))
        is_new_doc = is_new_seed | mark_run_starts(self.documents)
        candidate_filter = CandidateFilter(
            self.matcher, self.contexts, self.word, is_new_seed, is_new_doc
        )
        return [
            pair
            for batch in candidate_filter.pairs(all_indices, all_indices, batch_size)
            for pair in zip(*batch)
        ]

    def aligning(self) -> Iterator[tuple[int, int]]:
        texts = [context[context != 0].tolist() for context in self.contexts]
        seed_offsets = self.word.clip(max=self.side).tolist()
        thresholds = self.matcher.min_words, self.matcher.min_identity
        for copy_idx, (seed, doc_id) in enumerate(zip(self.seeds, self.documents)):
            for source_idx in np.flatnonzero(
                (self.seeds == seed) & (self.documents < doc_id)
            ):
                if align_chain(
                    texts[copy_idx],
                    texts[source_idx],
                    [(seed_offsets[copy_idx], seed_offsets[source_idx])],
                    *thresholds,
                ):
                    yield copy_idx, source_idx


def make_mutated_fragments(count: int) -> list[list[str]]:
    """Sample fragments of a text with repeated-word runs, then replace, insert and delete words."""
    rng = random.Random(count)
    vocabulary = words(12, "pool")
    sampled_words = rng.choices(vocabulary, k=22)
    base_text = [
        word for word in sampled_words for _ in range(rng.choice([1, 1, 4, 9]))
    ]
    texts = []
    for i in range(count):
        start = rng.randrange(len(base_text) - 8)
        text = words(rng.randrange(9), i)
        for word in base_text[start : start + rng.randint(6, 22)]:
            random_word = rng.choice(vocabulary)
            text += rng.choices(
                [[word], [], [random_word], [word, random_word]], [16, 1, 1, 1]
            )[0]
        texts.append(text + words(rng.randint(3, 9), -i))
    return texts


@pytest.mark.parametrize(
    ("identity", "at_once", "share"),
    [(0.8, 2048, 1), (0.8, 30, 0.6), (0.6, 50, 1), (1.0, 50, 1)],
)
def test_keeps_all_aligned_pairs(identity, at_once, share):
    occurrences = SeedOccurrences(
        make_mutated_fragments(70), Matcher(12, identity, seed_words=3), share
    )
    candidate_pairs = occurrences.screened(at_once)
    aligned_pairs = set(occurrences.aligning())
    assert aligned_pairs and aligned_pairs <= set(candidate_pairs)
    assert sorted(candidate_pairs, key=lambda pair: pair[0]) == sorted(
        set(candidate_pairs)
    )


def test_documents_sharing_only_a_common_line_are_not_paired():
    line = words(20, "line")
    texts = [[*words(30, i), *line, *words(30, -i)] for i in range(1, 401)]
    occurrences = SeedOccurrences([*texts, texts[7]], Matcher())
    assert {
        tuple(occurrences.documents[list(pair)]) for pair in occurrences.screened(128)
    } == {(400, 7)}


def test_runs_below_min_passage_length_are_not_paired_with_longer_runs():
    texts = [
        [f"<{length}", *["again"] * length, f"{length}>"]
        for length in [*range(30, 50), 300]
    ]
    assert SeedOccurrences(texts, Matcher()).screened(2048) == []


def test_candidate_pairs_are_ordered_by_source_document():
    texts = [[f"<{i}", *["again"] * 52, f"{i}>"] for i in range(6)]
    occurrences = SeedOccurrences(texts, Matcher())
    source_doc_ids = [
        occurrences.documents[source_idx]
        for _, source_idx in occurrences.screened(2048)
    ]
    assert set(source_doc_ids) == set(range(5)) and source_doc_ids == sorted(
        source_doc_ids
    )
