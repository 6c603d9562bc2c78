"""Prune seed occurrences using sketches that store one byte per context word.

A trigram must contain an edit if no other occurrence has it on the same side of the seed. This
gives an edit-distance lower bound against thousands of occurrences at once. Hash collisions can
only lower the bound, so there are no false negatives.
"""

from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from advertide.llm.screening import ROUNDING_TOLERANCE, Pairs
from advertide.llm.sliding import mark_run_starts

if TYPE_CHECKING:
    from advertide.llm.passages import Matcher

_CELLS_PER_TRIPLE = 8
# An odd number shifted left by one byte, so the product depends on only three of the four bytes.
_HASH_MULTIPLIER = np.uint32(0x9E377900)


def to_sketch_symbols(words: np.ndarray) -> np.ndarray:
    """Map each word hash to one byte. Only the padding value 0 maps to 0."""
    return (words % 255 + (words != 0)).astype(np.uint8)


class SketchFilter:
    """Sketch filter over occurrences sorted by seed and document. Seeds need at least two words."""

    def __init__(
        self,
        matcher: "Matcher",
        sketches: np.ndarray,
        is_new_seed: np.ndarray,
        is_new_document: np.ndarray,
    ) -> None:
        self.matcher, self.sketches = matcher, sketches
        n_rows, width = sketches.shape
        self.side = (width - matcher.seed_words) // 2
        padded = np.append(sketches, np.uint8(0))
        self.triples = np.ndarray(
            (n_rows, width - 2), "<u4", padded, strides=(width, 1)
        )
        # [low, high) is the range of occurrences of the same seed in earlier documents.
        self.low, self.high = (
            np.maximum.accumulate(np.arange(n_rows) * is_start)
            for is_start in (is_new_seed, is_new_document)
        )

    def agreeing(
        self,
        copies: np.ndarray,
        sources: np.ndarray,
        words: np.ndarray,
        prefix_ends: np.ndarray,
    ) -> Pairs:
        """Return the ``copies`` and earlier ``sources`` whose ``words`` rows may share a prefix.

        ``prefix_ends`` holds, per occurrence, the last column where a source must match that copy.
        """
        width = words.shape[1]

        def hash_prefixes(occurrences: np.ndarray) -> np.ndarray:
            group_ids = self.low[occurrences, None] * width + np.arange(width)
            return group_ids << 32 | words[occurrences].cumsum(1, np.uint32)

        keys = hash_prefixes(copies)[np.arange(len(copies)), prefix_ends[copies]]
        keys, copy_key_idx = np.unique(keys, return_inverse=True)
        source_key_idx = (
            pc.index_in(hash_prefixes(sources).ravel(), pa.array(keys))
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(source_key_idx >= 0)
        hit_sources = sources[hits // width]
        hit_key_idx = source_key_idx[hits]

        first_source = np.full(len(keys), len(self.low))
        max_high = np.zeros(len(keys), np.int64)
        np.minimum.at(first_source, hit_key_idx, hit_sources)
        np.maximum.at(max_high, copy_key_idx, self.high[copies])
        hit_sources = hit_sources[hit_sources < max_high[hit_key_idx]]
        return (
            copies[first_source[copy_key_idx] < self.high[copies]],
            hit_sources[mark_run_starts(hit_sources)],
        )

    def promising(
        self, copies: np.ndarray, sources: np.ndarray, batch_size: int
    ) -> np.ndarray:
        """Return a mask of the ``copies`` and earlier ``sources`` that may align."""
        is_candidate = np.zeros(len(self.low), bool)
        for ref_start in range(0, len(sources), batch_size):
            refs = sources[ref_start : ref_start + batch_size]
            seed_end = self.low.searchsorted(refs[-1], "right")
            queries = copies[slice(*copies.searchsorted([refs[0], seed_end]))]
            for query_start in range(0, len(queries), batch_size):
                is_candidate[
                    self._thinned(queries[query_start : query_start + batch_size], refs)
                ] = True
        return is_candidate

    def _thinned(self, queries: np.ndarray, refs: np.ndarray) -> np.ndarray:
        """Return the queries and references left after iteratively pruning against each other."""
        min_words = self.matcher.min_words
        prev_n_pairs = np.inf
        # Insertions can make a copy longer than its source.
        min_source_words = int(min_words * self.matcher.min_identity)
        while 0 < (n_pairs := len(queries) * len(refs)) < 0.8 * prev_n_pairs:
            low = refs.searchsorted(self.low[queries])
            high = refs.searchsorted(self.high[queries])
            queries = self._supported(
                queries[low < high], refs, high[low < high], min_words
            )

            refs = refs[np.isin(self.low[refs], self.low[queries])]
            n_later = len(queries) - self.high[queries].searchsorted(refs, "right")
            refs = self._supported(refs, queries[::-1], n_later, min_source_words)
            prev_n_pairs = n_pairs
        return np.concatenate([queries, refs]) if n_pairs else queries[:0]

    def _supported(
        self, queries: np.ndarray, refs: np.ndarray, n_refs: np.ndarray, min_words: int
    ) -> np.ndarray:
        """Return the ``queries`` sharing enough trigrams with the first ``n_refs`` references."""
        if not len(queries):
            return queries
        # Give each seed its own region of the hash table to improve cache locality.
        seeds, sizes = np.unique(self.low[refs], return_counts=True)
        bits = (
            np.frexp(_CELLS_PER_TRIPLE * 2 * self.side * sizes)[1]
            .clip(max=24)
            .astype(np.uint32)
        )
        ref_idx = np.arange(len(refs), dtype=np.min_scalar_type(len(refs)))
        first_ref = np.full((1 << bits).sum(), len(refs), ref_idx.dtype)
        buckets = self._cells(refs, seeds, bits)
        np.minimum.at(first_ref, buckets.ravel(), ref_idx.repeat(buckets.shape[1]))

        is_missing = (
            first_ref.take(self._cells(queries, seeds, bits))
            >= n_refs.astype(ref_idx.dtype)[:, None]
        )
        is_padding = self.sketches[queries] == 0
        side_slices = np.s_[:, self.side - 1 :: -1], np.s_[:, -self.side :]
        missing_by_side = np.stack(
            [is_missing[side] | is_padding[side] for side in side_slices], 1
        )
        return queries[self._allows(np.ascontiguousarray(missing_by_side.T), min_words)]

    def _cells(
        self, occurrences: np.ndarray, seeds: np.ndarray, bits: np.ndarray
    ) -> np.ndarray:
        """Hash each trigram, salted with its seed and side, into the seed's ``2**bits`` buckets."""
        seed_idx = seeds.searchsorted(self.low[occurrences])[:, None]
        buckets = self.triples[occurrences]
        buckets[:, self.side :] += _HASH_MULTIPLIER >> 8
        buckets += self.low[occurrences, None].astype(np.uint32) * (
            _HASH_MULTIPLIER >> 7
        )
        buckets *= _HASH_MULTIPLIER
        buckets >>= 32 - bits[seed_idx]
        buckets += (np.cumsum(1 << bits, dtype=np.uint32) - (1 << bits))[seed_idx]
        return buckets

    def _allows(self, is_missing: np.ndarray, min_words: int) -> np.ndarray:
        """Check for a span of at least ``min_words`` around each seed that fits its edit budget.

        ``is_missing`` flags missing trigrams by end offset from the seed, side and occurrence. A
        deletion costs less than a substitution because it also lengthens the passage.
        """
        max_rate = np.float32(1 - self.matcher.min_identity)
        seed_words = self.matcher.seed_words
        costs = np.zeros((self.side + 1, *is_missing.shape[1:]), np.float32)
        # Minimum costs when the last word starts a run of matches, and when it does not.
        start_cost, extend_cost = costs[0] + 1, costs[0]
        for i, step_missing in enumerate(is_missing):
            extend_cost = np.minimum(start_cost, extend_cost + step_missing)
            start_cost = np.minimum(costs[max(i - 1, 0)] + 1, costs[i] + (1 - max_rate))
            np.minimum(start_cost, extend_cost, out=costs[i + 1])

        steps = np.arange(self.side + 1)
        costs -= max_rate * steps.astype(np.float32)[:, None, None]
        left, right = costs[:, 0], costs[:, 1]
        for i in range(self.side, 0, -1):
            np.minimum(left[i - 1], left[i], out=left[i - 1])
        right += left[(min_words - seed_words - steps).clip(0)]
        return right.min(0) <= max_rate * seed_words + ROUNDING_TOLERANCE
