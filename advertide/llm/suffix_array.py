"""Suffix array (SA-IS) and permuted longest-common-prefix (PLCP) array construction.

These are vectorised versions of the algorithms of Nong, Zhang and Chan ("Linear suffix array
construction by almost pure induced-sorting", 2009) and of Kärkkäinen, Manzini and Puglisi
("Permuted longest-common-prefix array", 2009). The input text must be an array of unsigned symbols
that ends with a zero sentinel and contains no other zeros.
"""

import numpy as np

from advertide.llm.sliding import mark_run_starts


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _mark_s_type_suffixes(text)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms)
    l_pass = _InducedSortPass(text, ~is_s_type, is_lms)
    s_pass = _InducedSortPass(
        text.max() - text, is_s_type & (text > 0), ~is_s_type | (text == 0)
    )

    def induce_sort(seeds: np.ndarray) -> np.ndarray:
        l_order = l_pass.run(seeds)
        l_suffixes = np.concatenate(
            [l_order[:1], l_order.compress(~is_s_type.take(l_order))]
        )
        return s_pass.run(l_suffixes[::-1])[::-1]

    initial_order = induce_sort(
        lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    sorted_lms = initial_order.compress(is_lms.take(initial_order))
    lms_ranks = _rank_lms_substrings(text, lms_positions, sorted_lms)
    if int(lms_ranks.max()) + 1 < len(lms_ranks):
        sorted_lms = lms_positions[build_suffix_array(lms_ranks)]
    return induce_sort(sorted_lms)


def build_plcp_array(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its lexicographic predecessor, in text order.

    If both suffixes are preceded by the same symbol, the value is the previous one minus one, so
    only the remaining (irreducible) positions are compared.
    """
    predecessors = np.zeros(len(text), np.int32)
    predecessors[suffixes[1:]] = suffixes[:-1]
    is_irreducible = np.roll(text, 1) != text[predecessors - 1]
    irreducible = np.flatnonzero(is_irreducible[:-1])
    ends = np.zeros(len(text), np.int32)
    ends[irreducible] = irreducible + _compute_lcp_lengths(
        text, irreducible, predecessors[irreducible], len(text)
    )
    ends[-1] = len(text) - 1
    return np.maximum.accumulate(ends) - np.arange(len(text), dtype=np.int32)


def _mark_s_type_suffixes(text: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(mark_run_starts(text))
    symbols = text[starts]
    return np.append(symbols[:-1] < symbols[1:], True).repeat(
        np.diff(starts, append=len(text))
    )


class _InducedSortPass:
    """One scan over buckets in ascending symbol order, each holding induced suffixes, then seeds.

    Scanning suffix ``i`` places suffix ``i - 1`` in the next free slot of its bucket, if it is of
    the type being induced. All suffixes up to the first empty slot are scanned as one batch.
    """

    def __init__(
        self, symbols: np.ndarray, is_induced: np.ndarray, is_seed: np.ndarray
    ) -> None:
        self.symbols = symbols
        self.is_induced = is_induced
        induced_counts, seed_counts = (
            np.bincount(symbols.compress(mask), minlength=int(symbols.max()) + 1)
            for mask in (is_induced, is_seed)
        )
        self.size = int(induced_counts.sum() + seed_counts.sum())
        self.heads = (
            (induced_counts + seed_counts).cumsum() - induced_counts - seed_counts
        )
        self.seed_slots = induced_counts.cumsum(dtype=np.int32).repeat(seed_counts)
        self.seed_slots += np.arange(len(self.seed_slots), dtype=np.int32)

    def run(self, seeds: np.ndarray) -> np.ndarray:
        slots = np.empty(self.size, np.int32)
        heads = self.heads.copy()
        flags = bytearray(self.size + 1)
        is_filled = np.frombuffer(flags, bool)
        slots[self.seed_slots], is_filled[self.seed_slots] = seeds, True

        cursor = 0
        while cursor < self.size:
            next_empty = flags.find(0, cursor)
            preceding = slots[cursor:next_empty] - 1
            cursor = next_empty
            preceding = preceding.compress(self.is_induced.take(preceding))
            symbols = self.symbols.take(preceding)
            order = symbols.argsort(kind="stable")
            buckets = symbols.take(order).astype(np.intp)
            offsets = np.arange(len(buckets))
            offsets -= np.maximum.accumulate(offsets * mark_run_starts(buckets))
            targets = heads[buckets] + offsets
            slots[targets], is_filled[targets] = preceding.take(order), True
            np.add.at(heads, buckets, 1)
        return slots


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each leftmost S-type (LMS) substring, in text order."""
    by_position = np.zeros(len(text), np.int32)
    by_position[lms_positions] = np.diff(lms_positions, append=lms_positions[-1]) + 1
    lengths = by_position[sorted_lms]
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    lcp_lengths = _compute_lcp_lengths(
        text, sorted_lms[same_length], sorted_lms[same_length + 1], lengths[same_length]
    )
    is_new = np.ones(len(sorted_lms), bool)
    is_new[same_length + 1] = lcp_lengths < lengths[same_length]
    ranks = is_new.cumsum() - 1
    by_position[sorted_lms] = ranks
    return by_position[lms_positions].astype(np.min_scalar_type(ranks[-1]))


def _compute_lcp_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray | int
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, capped at ``limits``."""
    lengths = np.zeros(len(left), np.int32)
    limits = np.broadcast_to(limits, len(left))
    active, depth = np.arange(len(left)), 0
    while len(active):
        shifted = text[depth:]
        active = active.compress(
            shifted.take(left[active]) == shifted.take(right[active])
        )
        lengths[active] = depth = depth + 1
        active = active.compress(limits[active] > depth)
    return lengths
