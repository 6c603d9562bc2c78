"""Collinear seed chaining and seed-and-extend alignment of two texts."""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import islice, pairwise
from typing import NamedTuple

# The word positions of a seed in the query (the suspected copy) and in the source.
Match = tuple[int, int]

# An extension's score is its length in words minus a penalty per edit. At this penalty, one
# substitution cancels out one matching word.
_BREAK_EVEN_PENALTY = 2.0
_X_DROP_WORDS = 6
_MAX_GAP_LENGTH = 20
_WORD_BATCH_SIZE = 12


class Alignment(NamedTuple):
    """Aligned word ranges in the query and the source, with the number of edits between them."""

    start: int
    stop: int
    source_start: int
    source_stop: int
    edits: int

    @property
    def identity(self) -> float:
        length = max(self.stop - self.start, self.source_stop - self.source_start)
        return (length - self.edits) / length


class _MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over (score, match index) entries, by rank."""

    def __init__(self, size: int) -> None:
        self._nodes = [(float("-inf"), -1)] * (size + 1)

    def offer(self, rank: int, entry: tuple[float, int]) -> None:
        node = rank + 1
        while node < len(self._nodes) and self._nodes[node] < entry:
            self._nodes[node] = entry
            node += node & -node

    def best_below(self, rank: int) -> tuple[float, int]:
        best = self._nodes[0]
        while rank:
            best = max(best, self._nodes[rank])
            rank &= rank - 1
        return best


def find_collinear_chains(matches: Sequence[Match], reward: int) -> list[list[int]]:
    """Partition the match indices into chains that increase in both texts, best chain first.

    ``matches`` must be strictly increasing in query position. Each match scores ``reward``, and the
    gap cost is the total number of words advanced in both texts. That cost separates into one term
    per match, so the best predecessor is a prefix maximum and chaining runs in O(n log n).
    """
    gaps = ((b[0] - a[0], b[1] - a[1]) for a, b in pairwise(matches))
    if matches and all(
        0 < source_gap < reward - query_gap for query_gap, source_gap in gaps
    ):
        return [list(range(len(matches)))]

    source_positions = sorted({source_pos for _, source_pos in matches})
    tree = _MaxFenwickTree(len(source_positions))
    scores, predecessors = [], []
    for index, (pos, source_pos) in enumerate(matches):
        rank = bisect_left(source_positions, source_pos)
        prefix_max, best_index = tree.best_below(rank)
        gain = prefix_max - pos - source_pos
        scores.append(reward + max(gain, 0))
        predecessors.append(best_index if gain > 0 else None)
        tree.offer(rank, (scores[-1] + pos + source_pos, index))

    chains, visited = [], set()
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while index is not None and index not in visited:
            visited.add(index)
            chain.append(index)
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def passes_bigram_filter(
    query: list[bytes], source: list[bytes], min_words: int, min_identity: float
) -> bool:
    """Check whether the texts share enough bigrams to align. Each edit breaks at most two."""
    min_shared = int((2 * min_identity - 1) * min_words) - 1
    shared_bigrams = filter(set(pairwise(source)).__contains__, pairwise(query))
    return min_shared <= 0 or any(islice(shared_bigrams, min_shared - 1, None))


def align_chain(
    query: list[bytes],
    source: list[bytes],
    chain: list[Match],
    min_words: int,
    min_identity: float,
) -> list[Alignment]:
    """Extend seeds both ways, merge neighbours, and return alignments of at least ``min_words``.

    An extension below ``min_identity`` is retried with a stricter edit penalty, under which only
    regions above that identity score positively. Short gaps are bridged if the merged alignment
    meets ``min_identity``, counting every word of the gap as an edit. The words of a fragment that
    is too short can be reused by the next seed. Fragments are dropped only if expanding them across
    adjacent edits also fails to reach ``min_words``, or if they overlap an accepted alignment.
    """
    strict_penalty, strict_until = (
        max(1 / max(1 - min_identity, 1e-9), _BREAK_EVEN_PENALTY),
        0,
    )
    reversed_texts = query[::-1], source[::-1]
    n, m = len(query), len(source)

    def extend_seed(
        pos: int, source_pos: int, prev: Alignment, penalty: float
    ) -> Alignment:
        min_source_pos = prev.source_stop if prev.source_stop <= source_pos else 0
        left_limits = n - min(prev.stop, pos), m - min_source_pos
        left, source_left, left_edits = _extend_alignment(
            *reversed_texts, (n - pos, m - source_pos), left_limits, penalty
        )
        stop, source_stop, right_edits = _extend_alignment(
            query, source, (pos, source_pos), (n, m), penalty
        )
        return Alignment(
            n - left, stop, m - source_left, source_stop, left_edits + right_edits
        )

    def align_seed(prev: Alignment, pos: int, source_pos: int) -> Alignment:
        nonlocal strict_until
        current = extend_seed(
            pos,
            source_pos,
            prev,
            strict_penalty if pos < strict_until else _BREAK_EVEN_PENALTY,
        )
        if current.identity < min_identity:
            strict_until, current = current.stop, extend_seed(
                pos, source_pos, prev, strict_penalty
            )
        return current

    sentinel = Alignment(0, 0, 0, 0, 0)
    candidates, fragments = [sentinel], []
    for pos, source_pos in chain:
        prev = candidates[-1]
        is_same_diagonal = source_pos - pos == prev.source_stop - prev.stop
        if (
            pos + (1 if is_same_diagonal else min_words) <= prev.stop
            or query[pos] != source[source_pos]
        ):
            continue
        current = align_seed(prev, pos, source_pos)

        gaps = current.start - prev.stop, current.source_start - prev.source_stop
        edits = prev.edits + max(gaps) + current.edits
        merged = Alignment(
            prev.start, current.stop, prev.source_start, current.source_stop, edits
        )
        is_short_gap = 0 <= min(gaps) and max(gaps) <= _MAX_GAP_LENGTH
        if prev is not sentinel and is_short_gap and merged.identity >= min_identity:
            candidates[-1] = merged
        elif prev is not sentinel and prev.stop - prev.start < min_words:
            fragments.append(prev)
            candidates[-1] = align_seed(candidates[-2], pos, source_pos)
        else:
            candidates.append(current)
    long_enough = (
        span for span in candidates[1:] if span.stop - span.start >= min_words
    )
    accepted = [span for span in long_enough if span.identity >= min_identity]
    fragments += [span for span in candidates[1:] if span.stop - span.start < min_words]
    for fragment in fragments:
        if all(
            span.stop <= fragment.start or fragment.stop <= span.start
            for span in accepted
        ):
            accepted += _expand_fragment(
                fragment, (query, source), reversed_texts, min_words, min_identity
            )
    return sorted(accepted)


def _expand_fragment(
    fragment: Alignment,
    texts: tuple,
    reversed_texts: tuple,
    min_words: int,
    min_identity: float,
) -> list[Alignment]:
    """Return a fragment's highest-identity valid expansion across adjacent edits, if any."""
    n, m = map(len, texts)
    max_edits = int(min_words / max(min_identity, 0.5)) - min_words - fragment.edits
    left_ends = _find_reachable_ends(
        *reversed_texts, (n - fragment.start, m - fragment.source_start), max_edits
    )
    right_ends = _find_reachable_ends(
        *texts, (fragment.stop, fragment.source_stop), max_edits
    )
    candidates = (
        Alignment(
            n - left,
            stop,
            m - source_left,
            source_stop,
            fragment.edits + left_edits + right_edits,
        )
        for (left, source_left), left_edits in left_ends.items()
        for (stop, source_stop), right_edits in right_ends.items()
        if stop - (n - left) >= min_words
    )
    best = max(candidates, key=lambda span: (span.identity, span), default=None)
    return [best] if best and best.identity >= min_identity else []


def _find_reachable_ends(
    query: list[bytes], source: list[bytes], origin: Match, max_edits: int
) -> dict[Match, int]:
    """Map the end of each matching run within ``max_edits`` of ``origin`` to its edit count.

    Insertions and deletions are allowed only between matching words. Otherwise a common word would
    match by chance on one of the many diagonals, and any long fragment would be accepted.
    """
    ends, frontier = {origin: 0}, {origin}
    for edits in range(1, max_edits + 1):
        steps = [(pos + 1, source_pos + 1, True) for pos, source_pos in frontier]
        for pos, source_pos in frontier & ends.keys():
            steps += [(pos + 1, source_pos, False), (pos, source_pos + 1, False)]
        frontier = set()
        for start, source_pos, is_substitution in steps:
            pos = start
            while (
                pos < len(query)
                and source_pos < len(source)
                and query[pos] == source[source_pos]
            ):
                pos, source_pos = pos + 1, source_pos + 1
            if pos > start:
                ends.setdefault((pos, source_pos), edits)
            if pos > start or is_substitution:
                frontier.add((pos, source_pos))
    return ends


def _extend_alignment(
    query: list[bytes],
    source: list[bytes],
    origin: Match,
    limits: Match,
    penalty: float,
) -> tuple[int, int, int]:
    """Return the end positions and edit count of the best X-drop extension from ``origin``.

    For each edit count, the wavefront holds the furthest position on every active diagonal.
    """
    best_score, best = 0.0, (*origin, 0)
    wavefront = [origin[0]]
    min_diagonal = origin[1] - origin[0]
    edits = 0
    (limit, source_limit), x_drop = limits, (penalty - 1) * _X_DROP_WORDS
    origin_offset = sum(origin) / 2
    while True:
        # Furthest positions after one more edit on the previous and current diagonals; -1 if none.
        next_wavefront, prev_reach, reach = [], -1, -1
        score_offset = origin_offset + penalty * edits
        for diagonal, pos in enumerate(wavefront, min_diagonal):
            stop = limit if limit + diagonal < source_limit else source_limit - diagonal
            if 0 <= pos < stop and query[pos] == source[pos + diagonal]:
                pos = _find_first_mismatch(query, source, pos + 1, diagonal, stop)
            score = pos + diagonal / 2 - score_offset
            if 0 <= pos <= stop and score >= best_score - x_drop:
                if score > best_score:
                    best_score = score
                    best = (pos, pos + diagonal, edits)
                if not next_wavefront:
                    min_diagonal = diagonal - 1
                next_wavefront.append(prev_reach if prev_reach > pos else pos + 1)
                prev_reach = reach if reach > pos else pos + 1
                reach = pos
            elif next_wavefront:
                next_wavefront.append(prev_reach)
                prev_reach, reach = reach, -1
        if not next_wavefront:
            return best
        wavefront = [*next_wavefront, prev_reach, reach]
        edits = edits + 1
        while wavefront[-1] < 0:
            wavefront.pop()


def _find_first_mismatch(
    query: list, source: list, pos: int, diagonal: int, stop: int
) -> int:
    """Return the first mismatch in ``[pos, stop)`` on a diagonal, or ``stop`` if there is none."""
    while pos < stop and query[pos] == source[pos + diagonal]:
        batch_stop = min(pos + _WORD_BATCH_SIZE, stop)
        if query[pos:batch_stop] != source[pos + diagonal : batch_stop + diagonal]:
            while query[pos] == source[pos + diagonal]:
                pos += 1
            break
        pos = batch_stop
    return pos
