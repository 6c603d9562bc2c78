"""Prune candidate pairs of seed occurrences with edit-distance lower bounds (no false negatives).

Occurrences within one run of a repeated word form a segment; every other occurrence is its own
segment. A bigram filter first checks each segment against many others at once, and a bag-of-words
filter then checks each remaining pair. Only surviving pairs are expanded into occurrence pairs.
"""

from collections.abc import Callable, Iterator
from typing import TYPE_CHECKING, NamedTuple

import numpy as np

if TYPE_CHECKING:
    from advertide.llm.passages import Matcher

ROUNDING_TOLERANCE = 1e-3

_NUM_SYMBOLS = 2048
_CELLS_PER_PAIR = 8
_INITIAL_ROUNDS = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

Pairs = tuple[np.ndarray, np.ndarray]


def _explode_ranges(
    low: np.ndarray, high: np.ndarray, batch_size: int
) -> Iterator[Pairs]:
    """Explode each row's ``range(low, high)`` into ordered batches of (row index, value) pairs."""
    ends = np.cumsum(high - low)
    for start in range(0, ends.max(initial=0), batch_size):
        stop = min(start + batch_size, ends[-1])
        rows = np.arange(ends.searchsorted(start, "right"), ends.searchsorted(stop) + 1)
        counts = np.diff(ends[rows].clip(max=stop), prepend=start)
        yield rows.repeat(counts), np.arange(start, stop) + (
            high[rows] - ends[rows]
        ).repeat(counts)


class _ContextWordBags(NamedTuple):
    """Bags of words for the left and right contexts of a set of segments, hashed to symbols.

    ``nth`` is each word's occurrence number within its symbol. ``counts`` and ``firsts`` hold the
    frequency and first position, indexed by segment, side and symbol. ``repeats`` is the core
    length plus the number of context words that equal the core's boundary word on their side.
    """

    cores: np.ndarray
    repeats: np.ndarray
    is_word: np.ndarray
    symbols: np.ndarray
    nth: np.ndarray
    counts: np.ndarray
    firsts: np.ndarray


class CandidateFilter:
    """Candidate pair filter over segments of occurrences sorted by seed, document and position.

    Each segment has a core (its seed or its entire run) and two contexts, ordered outwards.
    """

    def __init__(
        self,
        matcher: "Matcher",
        contexts: np.ndarray,
        word: np.ndarray,
        is_new_seed: np.ndarray,
        is_new_document: np.ndarray,
    ) -> None:
        self.min_words = matcher.min_words
        self.slack = np.float32(1 - matcher.min_identity)
        side_len = (contexts.shape[1] - matcher.seed_words) // 2
        is_mismatch = contexts[:, -side_len - 1 :: -1] != contexts[:, side_len, None]
        is_mismatch[:, -1] = True
        run_offsets = is_mismatch.argmax(1) - matcher.seed_words
        firsts = np.flatnonzero(
            is_new_document | (np.diff(word, prepend=0) > run_offsets.clip(0))
        )
        self.bounds = np.append(firsts, len(word))
        lasts = self.bounds[1:] - 1

        self.cores = word[lasts] - word[firsts] + matcher.seed_words
        # Each context starts with the core's boundary word on that side.
        self.sides = np.stack(
            [contexts[firsts, side_len::-1], contexts[lasts, -side_len - 1 :]], 1
        )
        self._complete(np.flatnonzero(run_offsets[firsts] >= 0))
        # [low, high) is the range of segments with the same seed in earlier documents.
        self.low, self.high = (
            np.maximum.accumulate(
                np.arange(len(firsts), dtype=np.int32) * is_start[firsts]
            )
            for is_start in (is_new_seed, is_new_document)
        )

    def _complete(self, runs: np.ndarray) -> None:
        """Extend each core to cover its entire run, shifting those words out of the contexts."""
        sides = self.sides[runs]
        width = self.sides.shape[2]
        shift = np.logical_and.accumulate(sides[..., 1:] == sides[..., :1], 2).sum(
            2, keepdims=True
        )
        padded = np.pad(sides, ((0, 0), (0, 0), (0, width)))
        self.sides[runs] = np.take_along_axis(padded, shift + np.arange(width), 2)
        self.cores[runs] += shift.sum((1, 2))

    def pairs(
        self,
        copies: np.ndarray,
        sources: np.ndarray,
        batch_size: int,
        prefilter: Callable[
            [np.ndarray, np.ndarray], np.ndarray | bool
        ] = lambda *_: True,
    ) -> Iterator[Pairs]:
        """Pair each of ``copies`` with the earlier ``sources`` it may align with, in source order.

        ``prefilter`` is a cheap predicate on two single occurrences, applied before the bounds. It
        is evaluated as late as possible, so it may reject more as the caller consumes the pairs.
        """
        copy_ptr = copies.searchsorted(self.bounds)
        source_ptr = sources.searchsorted(self.bounds)
        n_copies = np.diff(copy_ptr)
        n_sources = np.diff(source_ptr)

        def should_compare(queries: np.ndarray, refs: np.ndarray) -> np.ndarray:
            has_multiple = n_copies[queries] * n_sources[refs] > 1
            return has_multiple | prefilter(
                copies[copy_ptr[queries]], sources[source_ptr[refs]]
            )

        all_queries = np.flatnonzero((n_copies > 0) & (self.low < self.high))
        blocks = self._blocks(all_queries, np.flatnonzero(n_sources), batch_size)
        candidates = (
            batch
            for block in blocks
            for batch in self._in_turns(*block, batch_size, should_compare)
        )
        for queries, refs in candidates:
            for pair_idx, copy_idx in _explode_ranges(
                copy_ptr[queries], copy_ptr[queries + 1], 32 * batch_size
            ):
                pair_refs = refs[pair_idx]
                for row, source_idx in _explode_ranges(
                    source_ptr[pair_refs], source_ptr[pair_refs + 1], 32 * batch_size
                ):
                    yield copies[copy_idx[row]], sources[source_idx]

    def _blocks(
        self, all_queries: np.ndarray, all_refs: np.ndarray, batch_size: int
    ) -> Iterator[Pairs]:
        """Yield bounded blocks of query and reference segments, pruned against each other."""
        for query_start in range(0, len(all_queries), batch_size):
            batch = all_queries[query_start : query_start + batch_size]
            low, high = all_refs.searchsorted(
                [self.low[batch[0]], self.high[batch[-1]]]
            )
            for ref_start in range(low, high, batch_size):
                queries = batch
                refs = all_refs[ref_start : min(ref_start + batch_size, high)]
                prev_n_pairs = np.inf
                while 0 < (n_pairs := self._count(queries, refs)) < prev_n_pairs / 2:
                    queries = self._supported(queries, refs, self.high)
                    refs = self._supported(refs, queries, -self.high)
                    prev_n_pairs = n_pairs
                if n_pairs:
                    yield queries, refs

    def _earlier(self, queries: np.ndarray, refs: np.ndarray) -> Pairs:
        """Return each query's range of ``refs`` with the same seed in earlier documents."""
        return refs.searchsorted(self.low[queries]), refs.searchsorted(
            self.high[queries]
        )

    def _count(self, queries: np.ndarray, refs: np.ndarray) -> int:
        low, high = self._earlier(queries, refs)
        return (high - low).sum()

    def _supported(
        self, queries: np.ndarray, refs: np.ndarray, order: np.ndarray
    ) -> np.ndarray:
        """Return the ``queries`` that share enough bigrams with ``refs`` of a lower ``order``.

        An edit breaks at most two bigrams, so a passage misses at most two per allowed edit.
        """
        if not len(refs):
            return refs
        bits = min((_CELLS_PER_PAIR * len(refs) * self.sides[0].size).bit_length(), 32)
        min_order = np.full(2**bits, len(order), np.int32)
        buckets = self._pair_cells(refs, bits)
        np.minimum.at(min_order, buckets.ravel(), order[refs].repeat(buckets[0].size))
        is_missing = (
            min_order.take(self._pair_cells(queries, bits))
            >= order[queries, None, None]
        )
        is_missing |= self.sides[queries, :, 1:] == 0
        max_rate = min(2 * self.slack, 1)
        return queries[
            self._allows(
                is_missing.cumsum(2, np.float32), self.cores[queries], max_rate
            )
        ]

    def _pair_cells(self, segments: np.ndarray, bits: int) -> np.ndarray:
        """Hash each bigram to a bucket, salted with its seed and side."""
        words = self.sides[segments]
        salts = (2 * self.low[segments, None] + np.arange(2)).astype(np.uint32)[
            ..., None
        ]
        return (
            (words[..., :-1] + salts * _HASH_MULTIPLIER) * _HASH_MULTIPLIER
            + words[..., 1:]
        ) * _HASH_MULTIPLIER >> (32 - bits)

    def _allows(
        self, costs: np.ndarray, core_lens: np.ndarray, max_rate: float
    ) -> np.ndarray:
        """Check for a long enough span around each core that costs at most ``max_rate`` per word.

        ``costs`` holds the cumulative cost of extending to each word, indexed by row and side.
        """
        steps = np.arange(costs.shape[2] + 1, dtype=np.int32)[:, None]
        excess = np.zeros((len(steps), 2, len(core_lens)), np.float32)
        excess[1:] = costs.T
        excess -= max_rate * steps.astype(np.float32)[..., None]
        left, right = excess[:, 0], excess[:, 1]
        for i in range(len(steps) - 1, 0, -1):
            np.minimum(left[i - 1], left[i], out=left[i - 1])
        min_left_steps = np.maximum(self.min_words - core_lens - steps, 0)
        min_excess = (
            right
            + excess.take(min_left_steps * excess[0].size + np.arange(len(core_lens)))
        ).min(0)
        return min_excess <= max_rate * core_lens + ROUNDING_TOLERANCE

    def _bags(self, segments: np.ndarray) -> _ContextWordBags:
        words = self.sides[segments]
        symbols = (words % _NUM_SYMBOLS).astype(np.int32)
        buckets = symbols + self._offsets(np.arange(len(segments)))
        counts, first_pos = np.zeros(
            (2, 2 * len(segments) * _NUM_SYMBOLS), np.min_scalar_type(words.shape[2])
        )
        ordinals = np.empty(words.shape, counts.dtype)
        for i in range(1, words.shape[2]):
            counts[buckets[..., i]] = ordinals[..., i] = counts[buckets[..., i]] + 1
            first_pos[buckets[..., -i]] = words.shape[2] - i - 1
        # A run's repeated word may align with any position in the other core.
        counts[buckets[..., 0]], first_pos[buckets[..., 0]] = words.shape[2], 0
        repeats = self.cores[segments] + (symbols[..., 1:] == symbols[..., :1]).sum(
            (1, 2)
        )
        context_arrays = (
            np.ascontiguousarray(arr[..., 1:])
            for arr in (words != 0, symbols, ordinals)
        )
        return _ContextWordBags(
            self.cores[segments], repeats, *context_arrays, counts, first_pos
        )

    @staticmethod
    def _offsets(rows: np.ndarray) -> np.ndarray:
        return ((2 * rows[:, None] + np.arange(2)) * _NUM_SYMBOLS)[..., None]

    def _in_turns(
        self,
        queries: np.ndarray,
        refs: np.ndarray,
        batch_size: int,
        should_compare: Callable,
    ) -> Iterator[Pairs]:
        """Yield candidate pairs round-robin, so a segment that aligns early has few in flight."""
        copy_bags = self._bags(queries)
        source_bags = self._bags(refs)
        (low, high), n_rounds = self._earlier(queries, refs), _INITIAL_ROUNDS
        while (low < high).any():
            stop = np.minimum(low + n_rounds, high)
            candidates = [np.empty((2, 0), np.int64)]
            for copy_idx, source_idx in _explode_ranges(low, stop, 32 * batch_size):
                pairs = np.array([copy_idx, source_idx])[
                    :, should_compare(queries[copy_idx], refs[source_idx])
                ]
                for start in range(0, pairs.shape[1], batch_size):
                    candidates.append(
                        self._near(
                            copy_bags,
                            source_bags,
                            *pairs[:, start : start + batch_size],
                        )
                    )
            copy_idx, source_idx = np.hstack(candidates)
            order = np.argsort(
                np.arange(len(copy_idx)) - copy_idx.searchsorted(copy_idx),
                kind="stable",
            )
            yield queries[copy_idx[order]], refs[source_idx[order]]
            low, n_rounds = stop, 4 * n_rounds

    def _near(
        self,
        copy_bags: _ContextWordBags,
        source_bags: _ContextWordBags,
        copy_idx: np.ndarray,
        source_idx: np.ndarray,
    ) -> Pairs:
        """Return segment pairs sharing enough words, between matching endpoints, for a passage."""
        # Alignment consumes a run before editing, so a short isolated run needs further matches.
        is_short = (
            source_bags.repeats[source_idx] == source_bags.cores[source_idx]
        ) & (source_bags.cores[source_idx] < self.min_words)
        core_lens = np.where(
            is_short,
            copy_bags.cores[copy_idx].clip(max=self.min_words - 1),
            copy_bags.cores[copy_idx],
        )
        buckets = self._offsets(source_idx) + copy_bags.symbols[copy_idx]
        counts = source_bags.counts.take(buckets) * copy_bags.is_word[copy_idx]
        is_missing = copy_bags.nth[copy_idx] > counts
        extra_repeats = np.maximum(
            copy_bags.repeats[copy_idx] - source_bags.repeats[source_idx], 0
        )
        overlap = (
            copy_bags.cores[copy_idx]
            + is_missing[0].size
            - is_missing.sum((1, 2), np.int32)
            - extra_repeats
        )
        candidates = np.flatnonzero(
            overlap >= (1 - self.slack) * self.min_words - ROUNDING_TOLERANCE
        )
        edits = np.where(
            counts[candidates], is_missing[candidates].cumsum(2, np.float32), np.inf
        )
        within_budget = self._allows(edits, core_lens[candidates], self.slack)
        copy_idx, source_idx, buckets, core_lens = (
            arr[candidates[within_budget]]
            for arr in (copy_idx, source_idx, buckets, core_lens)
        )

        # Extra source words before a matching word also count as edits, although a deletion
        # also lengthens the passage.
        is_extra = source_bags.nth[source_idx] > copy_bags.counts.take(
            self._offsets(copy_idx) + source_bags.symbols[source_idx]
        )
        row_offsets = np.arange(0, is_extra.size, is_extra.shape[2]).reshape(-1, 2, 1)
        n_skipped = is_extra.cumsum(2, np.float32).take(
            row_offsets + source_bags.firsts.take(buckets)
        )
        edits = np.maximum(edits[within_budget], (1 - self.slack) * n_skipped)
        within_budget = self._allows(edits, core_lens, self.slack)
        return copy_idx[within_budget], source_idx[within_budget]
