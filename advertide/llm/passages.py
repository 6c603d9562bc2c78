"""Find and remove passages that are exact or near duplicates of text in an earlier document.

Seeds are word k-mers, from which winnowing selects minimizers. Each minimizer is joined to its
first occurrence in the corpus with the same passage-length context, falling back to its first
occurrence overall. The number of matches is therefore linear, not quadratic, in the number of
documents sharing a passage. Matches between a document and a source are chained in order, and the
texts are aligned along each chain. Only the excerpts around chains are ever joined together.

Every seed still uncovered, minimizer or not, is then checked against all earlier documents that
contain it, until one aligns. A passage is missed if its edits leave no ``seed_words`` consecutive
words intact, or are so dense that the alignment ends before reaching the minimum length.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertide.llm.chaining import (
    align_chain,
    find_collinear_chains,
    passes_bigram_filter,
)
from advertide.llm.frames import (
    encode_documents,
    align_join_key_type,
    apply_row_udf,
    apply_text_udf,
    stored,
    join_findings,
)
from advertide.llm.holders import shard_texts, find_remaining_matches
from advertide.llm.partners import CHAIN_SCHEMA, find_initial_chains
from advertide.llm.ranges import (
    WHITESPACE,
    merge_ranges,
    ranges_or_empty,
    remove_word_ranges,
)
from advertide.llm.sliding import (
    find_minimizers,
    mark_run_starts,
    hash_spans,
    hash_windows,
)
from advertide.operators.sizing import broadcast_if_small

_CHAINS_SCHEMA = f"array<struct<{CHAIN_SCHEMA}>>"
_PASSAGES_SCHEMA = """array<struct<
    start: int, stop: int, source_start: int, source_stop: int, identity: double>>"""
_ALIGNMENT_COLUMNS = ["start", "stop", "source_start", "source_stop", "identity"]
_WORD_BYTE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))


class Texts(NamedTuple):
    """A batch of tokenized texts, flattened into one sequence and indexed by word position.

    Per text, ``bounds`` holds the first word position and ``offsets`` the first byte offset. Per
    position, ``owners`` holds the text index, ``starts`` and ``stops`` the word's byte range,
    ``words`` the word hash and ``seeds`` the k-mer hash. ``places`` lists the positions whose
    k-mer lies within a single text that is long enough to contain a passage.
    """

    bounds: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    words: np.ndarray
    seeds: np.ndarray
    places: np.ndarray


@dataclass(frozen=True)
class Matcher:
    """Matching criteria and executor-side steps for passages of at least ``min_words`` words.

    Words are split on ASCII whitespace, with A-Z lowercased. ``min_identity`` is the minimum
    fraction of a passage's words that need no edit. In each window of ``spacing`` k-mers of
    ``seed_words`` words, the longest is the minimizer, since long words rarely match by chance.
    A word that repeats the previous one adds no length, as it does not help identify the position.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 5
    spacing: int = 20

    @property
    def _margin(self) -> int:
        """Maximum number of words an alignment may extend past its chain's outermost seeds."""
        return self.min_words + self.spacing

    def parse(self, texts: Sequence[bytes]) -> Texts:
        data = b" ".join([b"", *texts, b""]).lower()
        offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        chars = np.frombuffer(data, np.uint8)
        in_word = (chars != ord(" ")) & ((chars < ord("\t")) | (chars > ord("\r")))
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, stops = edges[::2] + 1, edges[1::2] + 1
        bounds = starts.searchsorted(offsets)
        word_counts = np.diff(bounds)
        text_idx = np.arange(len(texts)).repeat(word_counts)
        word_hashes = hash_spans(data, starts, stops)
        positions = np.flatnonzero(self._fits(bounds, self.seed_words))
        seed_hashes = hash_windows(word_hashes, self.seed_words)
        return Texts(
            bounds,
            offsets,
            text_idx,
            starts,
            stops,
            word_hashes,
            seed_hashes,
            positions,
        )

    def waypoints(self, texts: Texts) -> np.ndarray:
        """Return the minimizer positions selected by winnowing, in order."""
        hashes = texts.seeds
        lengths = texts.stops - texts.starts
        prefix_sums = np.cumsum(lengths * mark_run_starts(texts.words))
        seed_lengths = (
            prefix_sums[self.seed_words - 1 :] - (prefix_sums - lengths)[: len(hashes)]
        )
        ranks = (255 - seed_lengths.clip(max=255)).view(np.uint64) << np.uint64(
            56
        ) | hashes >> 8
        positions = find_minimizers(ranks, self.spacing)
        positions = positions[
            self._fits(texts.bounds, self.spacing + self.seed_words - 1)[
                : len(positions)
            ]
        ]
        positions = positions[mark_run_starts(positions)]
        # In periodic text all k-mers tie, so one per block of ``spacing`` positions is enough.
        block_starts = (
            positions
            - (positions - texts.bounds[texts.owners[positions]]) % self.spacing
        )
        return positions[
            mark_run_starts(hashes[positions]) | mark_run_starts(block_starts)
        ]

    def _fits(self, bounds: np.ndarray, width: int) -> np.ndarray:
        """Mark positions where a ``width``-word window fits in a text of at least ``min_words``."""
        word_counts = np.diff(bounds)
        valid_counts = (
            (word_counts - width + 1) * (word_counts >= self.min_words)
        ).clip(0)
        run_lengths = np.column_stack(
            [valid_counts, word_counts - valid_counts]
        ).ravel()
        return np.tile([True, False], len(word_counts)).repeat(run_lengths)

    def located(self, texts: Texts, positions: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each position's word index in its text and the byte range needed for alignment."""
        text_idx = texts.owners[positions]
        first = texts.bounds[text_idx]
        last = texts.bounds[text_idx + 1] - 1
        starts = texts.starts[np.maximum(positions - self._margin, first)]
        stops = texts.stops[
            np.minimum(positions + self.seed_words - 1 + self._margin, last)
        ]
        return (
            positions - first,
            starts - texts.offsets[text_idx],
            stops - texts.offsets[text_idx],
        )

    def seeds(self, *raw_texts: bytes) -> np.ndarray:
        """Return one record per minimizer in the texts, in order.

        ``sequel`` is the context hash. It covers the seed and the ``min_words`` words starting at
        it, or the text's last ``min_words`` words if fewer remain.
        """
        texts = self.parse(raw_texts)
        positions = self.waypoints(texts)
        seeds = texts.seeds[positions]
        text_idx = texts.owners[positions]
        last_start = texts.bounds[text_idx + 1] - self.min_words
        context_hashes = (
            seeds
            + hash_windows(texts.words, self.min_words)[
                np.minimum(positions, last_start)
            ]
        )
        columns = seeds, context_hashes, *self.located(texts, positions), text_idx
        return np.rec.fromarrays(columns, names="seed,sequel,word,since,until,text")

    def chains(self, matches: list[list[int]]) -> list[tuple]:
        chains = []
        for indices in find_collinear_chains(
            [match[:2] for match in matches], reward=2 * self._margin
        ):
            positions, source_positions, starts, stops, source_starts, source_stops = (
                zip(*(matches[index] for index in indices), strict=True)
            )
            bounds = starts[0], stops[-1], source_starts[0], source_stops[-1]
            chains.append((positions, source_positions, *bounds))
        return chains

    def align(
        self,
        positions: list[int],
        source_positions: list[int],
        excerpt: bytes,
        source_excerpt: bytes,
    ) -> list[tuple]:
        words = excerpt.lower().split()
        source_words = source_excerpt.lower().split()
        # A single-seed chain is usually a chance match.
        if len(positions) == 1 and not passes_bigram_filter(
            words, source_words, self.min_words, self.min_identity
        ):
            return []
        offset, source_offset = (
            max(side[0] - self._margin, 0) for side in (positions, source_positions)
        )
        chain = [
            (i - offset, j - source_offset)
            for i, j in zip(positions, source_positions, strict=True)
        ]
        return [
            (
                offset + alignment.start,
                offset + alignment.stop,
                source_offset + alignment.source_start,
                source_offset + alignment.source_stop,
                alignment.identity,
            )
            for alignment in align_chain(
                words, source_words, chain, self.min_words, self.min_identity
            )
        ]


def find_passages(documents: DataFrame, matcher: Matcher = Matcher()) -> DataFrame:
    """Return one row per passage: ``doc_id``, ``source_id``, their word ranges and ``identity``.

    Documents (doc_id, text) are ordered by id, nulls first, and then by text hash. Rows equal in
    both are treated as one document. Null, empty and short texts have no passages, and repeats
    within a document are not reported. Empty input yields empty output; other columns are ignored.
    """
    passages = _compute_passages(documents, matcher)
    id_cols = ["document.doc_id", F.col("source.doc_id").alias("source_id")]
    return passages.select(*id_cols, *passages.drop("document", "source").columns)


def remove_passages(documents: DataFrame, matcher: Matcher = Matcher()) -> DataFrame:
    """Deduplicate passages, keeping each only in the first document that contains it.

    Adds or replaces ``removed_ranges`` (word ranges), ``kept_text``, ``source_ids`` (the documents
    that retain the removed passages) and ``n_reuses`` (the number of passages in later documents
    that duplicate this one). Other columns pass through, and duplicate rows get identical results.
    See ``find_passages`` for edge cases.
    """
    passages = _compute_passages(documents, matcher)
    source_ids = F.sort_array(F.collect_set("source.doc_id")).alias("source_ids")
    reuse_counts = passages.groupBy(F.col("source").alias("document")).count()
    findings = (
        merge_ranges(passages, "document")
        .join(passages.groupBy("document").agg(source_ids), "document")
        .join(reuse_counts, "document", "full")
    )

    def build_columns(finding: Column) -> dict[str, Column]:
        removed_ranges = ranges_or_empty(finding.ranges)
        return {
            "removed_ranges": removed_ranges,
            "kept_text": remove_word_ranges(F.col("text"), removed_ranges, WHITESPACE),
            "source_ids": F.coalesce(finding.source_ids, F.array()),
            "n_reuses": F.coalesce(finding["count"], F.lit(0)),
        }

    return join_findings(documents, stored(findings), build_columns)


def count_words(text: Column) -> Column:
    """Count words using the same tokenization as the word ranges. Null text counts as 0."""
    return apply_text_udf(
        lambda data: (b" " + data).translate(_WORD_BYTE_TABLE).count(b"\0\1"),
        "long",
        text,
    )


def _compute_passages(documents: DataFrame, matcher: Matcher) -> DataFrame:
    texts = encode_documents(documents)
    shards = shard_texts(texts)
    initial = stored(_aligned(texts, find_initial_chains(shards, matcher), matcher))

    matches = find_remaining_matches(
        shards, stored(merge_ranges(initial, "document")), matcher
    )
    match = F.array(
        "word", "source_word", "since", "until", "source_since", "source_until"
    )
    chains = stored(
        matches.groupBy("document", "source", "word")
        .agg(F.min(F.struct(-F.col("stop"), match.alias("match"))).match.alias("match"))
        .groupBy("document", "source")
        .agg(F.sort_array(F.collect_list("match")).alias("matches"))
        .select(
            "document",
            "source",
            F.inline(apply_row_udf(matcher.chains, _CHAINS_SCHEMA, "matches")),
        )
    )
    additional = _aligned(texts, chains, matcher).unionByName(
        matches.select(initial.columns)
    )
    return stored(_merge_passages(initial, additional.distinct()))


def _merge_passages(initial: DataFrame, additional: DataFrame) -> DataFrame:
    """Merge in the additional passages that cover new words, longest first and then by source."""
    combined = initial.withColumn("kept", F.lit(1)).unionByName(
        additional.withColumn("kept", F.lit(0))
    )
    passage = F.struct(
        F.col("start") - F.col("stop"), "source", *_ALIGNMENT_COLUMNS, "kept"
    )
    grouped = combined.groupBy("document").agg(
        F.sort_array(F.collect_list(passage)).alias("all")
    )
    spans = F.transform(
        "all", lambda x: F.array(x.start, x.stop, F.xxhash64(x.source), x.kept)
    )
    grouped = grouped.withColumn(
        "numbers", apply_row_udf(_select_contributing_spans, "array<int>", spans)
    )
    selected = F.transform("numbers", lambda index: F.get("all", index))
    return grouped.select("document", F.inline(selected)).select(initial.columns)


def _select_contributing_spans(spans: list[list[int]]) -> list[int]:
    """Return the indices of the initial spans and of those that cover new words.

    An added span replaces any selected spans from the same source that it contains.
    """
    covered = np.zeros(max(stop for _, stop, *_ in spans), bool)
    selected = [index for index, (*_, is_initial) in enumerate(spans) if is_initial]
    for index in selected:
        covered[slice(*spans[index][:2])] = True
    for index, (start, stop, source, _) in enumerate(spans):
        if not covered[start:stop].all():
            covered[start:stop] = True
            selected = [
                other
                for other in selected
                if spans[other][0] < start
                or spans[other][1] > stop
                or spans[other][2] != source
            ] + [index]
    return selected


def _aligned(texts: DataFrame, chains: DataFrame, matcher: Matcher) -> DataFrame:
    doc_keys = chains.select(F.explode(F.array("document", "source")).alias("document"))
    doc_keys = broadcast_if_small(stored(doc_keys.distinct()))
    texts = align_join_key_type(texts, "document", chains).join(
        doc_keys, "document", "left_semi"
    )
    unique_texts = texts.dropDuplicates(["document"])

    # Extract each distinct source excerpt only once, even if many documents copy it.
    join_keys = ["source", "source_since", "source_until"]
    source_excerpts = unique_texts.toDF("source", "data").join(
        chains.select(join_keys).distinct(), "source"
    )
    source_excerpts = source_excerpts.select(
        *join_keys, _slice_data(*join_keys[1:]).alias("of_source")
    )
    pairs = unique_texts.join(chains.join(source_excerpts, join_keys), "document")

    excerpt = _slice_data("since", "until").alias("of_copy")
    pairs = pairs.select(
        "document", "source", "words", "source_words", excerpt, "of_source"
    )
    alignments = apply_row_udf(matcher.align, _PASSAGES_SCHEMA, *pairs.columns[2:])
    return pairs.select("document", "source", F.inline(alignments)).distinct()


def _slice_data(start_col: str, stop_col: str) -> Column:
    return F.substring("data", F.col(start_col) + 1, F.col(stop_col) - F.col(start_col))
