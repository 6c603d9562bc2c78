"""Match each seed not yet covered by a passage against all of its earlier occurrences.

Text shards exchange seeds to find those left uncovered after the first document that contains them.
Their occurrences are compared using ``sketches``, which prunes most candidates. Only the rest are
shuffled with their contexts: the hashes of the surrounding words. A context fits any passage
shorter than twice the minimum length, and every longer passage contains one of these. ``screening``
filters out most of the remaining pairs before alignment.

Duplicate texts have matching sketches, so source occurrences are deduplicated by context. The first
is kept, and only if it matches a later occurrence (a query) through its first uncovered word.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from advertide.llm.chaining import align_chain
from advertide.llm.frames import stored
from advertide.llm.lots import (
    TextShards,
    pack_binary_array,
    rank_documents,
    find_first_occurrences,
    packed,
    route_replies,
    rows_to_table,
    find_text_row_indices,
    unpack_records,
)
from advertide.llm.screening import ROUNDING_TOLERANCE, Pairs, CandidateFilter
from advertide.llm.sketches import SketchFilter, to_sketch_symbols
from advertide.llm.sliding import mark_run_starts, hash_windows
from advertide.operators.sizing import broadcast_if_small

if TYPE_CHECKING:
    from advertide.llm.passages import Matcher, Texts

_LOT_BYTES = 2**21
_LOTS_PER_RANGE = 32
_WAVE_BYTES = 2**26
_ROW_BYTES = 64
_TILE = 16384
_AT_ONCE = 2048

# Seed bit flags: it has an uncovered occurrence (_OPEN), it is required to find its run of shared
# words (_NEEDED), and it occurs in a document earlier than one where it is uncovered (_HELD).
_OPEN, _NEEDED, _HELD = 1, 2, 4
_HASH_DTYPE = np.dtype("u4")
_ENTRY_DTYPE = np.dtype(
    [("seed", _HASH_DTYPE), ("before", _HASH_DTYPE), ("marks", "u1")]
)
# ``covered`` counts the words covered by passages from the seed onward; -1 if none is left to find.
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("word", "i4"),
        ("since", "i4"),
        ("until", "i4"),
        ("covered", "i4"),
        ("leads", "?"),
    ]
)
# Each row is a segment of ``count`` occurrences, ``open`` of which are uncovered. Occurrences only
# share a row and a context within a run of one repeated word.
_SEGMENT_SCHEMA = (
    "seed long, word long, count long, open long, number long, context binary"
)
_MATCH_SCHEMA = """word int, source_word int, since int, until int, source_since int, source_until int,
    start int, stop int, source_start int, source_stop int, identity double"""


def shard_texts(texts: DataFrame) -> TextShards:
    """Split texts into shards small enough for a task to hold one sketch per word in memory."""
    return TextShards(texts, _LOT_BYTES, _LOTS_PER_RANGE)


def find_remaining_matches(
    lots: TextShards, covered_df: DataFrame, matcher: "Matcher"
) -> DataFrame:
    """Return matches that extend beyond each document's covered ``ranges``, with alignments."""
    worker = _MatchSearchWorker(matcher, lots.count)
    key_type = lots.key
    sketches_df = lots.exchange(
        worker.entries, worker.wanted, worker.sketches, _SEGMENT_SCHEMA, covered_df
    )
    runs_df = sketches_df.where("length(context) = 0").select("number", "word", "count")
    non_runs_df = sketches_df.where("length(context) > 0")
    tile_size = _HASH_DTYPE.itemsize * _TILE
    candidates_df = _compare_by_tile(
        non_runs_df, tile_size, worker.promising, runs_df.schema, lots
    )

    segments = F.sort_array(F.collect_set(F.struct("word", "count"))).alias("stretches")
    selected_df = (
        runs_df.union(candidates_df)
        .groupBy("number")
        .agg(segments)
        .join(lots.numbers, "number")
    )
    selected_df = stored(selected_df.join(covered_df, "document", "left"))
    texts_df = lots.texts.join(
        broadcast_if_small(selected_df), "document"
    ).dropDuplicates(["document"])
    contexts_df = stored(
        texts_df.mapInArrow(
            worker.contexts, f"{_SEGMENT_SCHEMA}, places binary, document {key_type}"
        )
    )
    output_schema = f"{_MATCH_SCHEMA}, document {key_type}, source {key_type}"
    return _compare_by_tile(contexts_df, _TILE, worker.matches, output_schema, lots)


def _compare_by_tile(
    segments_df: DataFrame,
    tile_size: int,
    compare_fn: Callable,
    output_schema: StructType | str,
    lots: TextShards,
) -> DataFrame:
    """Compare each seed's occurrences in tiles of about ``tile_size`` queries by as many sources."""
    row_bytes = F.length("context") + _ROW_BYTES
    num_rows, num_cols = (
        F.ceil(F.greatest(F.sum(name), F.lit(1)) / tile_size)
        for name in ("open", "count")
    )
    query_bytes = F.sum(F.when(F.col("open") > 0, row_bytes).otherwise(0))
    stats_df = segments_df.groupBy("seed").agg(
        num_rows.alias("rows"),
        num_cols.alias("columns"),
        (F.sum("count") * num_rows + F.sum("open") * (num_cols - 1)).alias("places"),
        (F.sum(row_bytes) * num_rows + query_bytes * (num_cols - 1)).alias("bytes"),
    )
    stats_df = stored(stats_df)
    num_occurrences, shuffle_bytes = (
        total or 0 for total in stats_df.agg(F.sum("places"), F.sum("bytes")).first()
    )
    tiles_df = _assign_tiles(
        segments_df, stats_df.where("columns > 1").select("seed", "rows", "columns")
    )

    # Contexts can be larger than the input texts, so shuffle in passes capped at the input size.
    num_passes = 1 + shuffle_bytes // max(lots.bytes, _WAVE_BYTES)
    num_partitions = 2 + lots.count // 8
    num_buckets = max(4 * num_occurrences // tile_size, 2 * num_partitions)
    tiles_df = tiles_df.withColumn("bucket", F.pmod(F.hash("seed"), F.lit(num_buckets)))
    tile_keys = ["bucket", "row", "column"]
    results = []
    for pass_idx in range(num_passes):
        pass_df = tiles_df.where(
            F.pmod(F.xxhash64(*tile_keys), F.lit(num_passes)) == pass_idx
        )
        grouped = pass_df.repartition(num_partitions, *tile_keys).groupBy(tile_keys)
        results.append(
            stored(grouped.applyInArrow(lambda tile: compare_fn(tile), output_schema))
        )
    return reduce(DataFrame.unionByName, results)


def _assign_tiles(segments_df: DataFrame, skewed_seeds_df: DataFrame) -> DataFrame:
    """Split each skewed seed into ``rows`` by ``columns`` tiles; other seeds get a single tile.

    Each segment is replicated as a source (``holds``) to every tile of one column. If it has
    uncovered occurrences, it is also replicated as a query (``asks``) to every tile of one row.
    """
    skewed_seeds_df = broadcast_if_small(stored(skewed_seeds_df))
    is_uncovered = F.col("open") > 0
    unskewed_df = segments_df.join(skewed_seeds_df, "seed", "left_anti").withColumns(
        {
            "row": F.lit(-1),
            "column": F.lit(-1),
            "holds": F.lit(True),
            "asks": is_uncovered,
        }
    )
    num_rows, num_cols, replica_id = map(F.col, ("rows", "columns", "turn"))
    salt = F.hash("number", F.floor(F.col("word") / _AT_ONCE))
    is_source = replica_id < num_rows
    replica_ids = F.sequence(
        F.lit(0), num_rows - 1 + F.when(is_uncovered, num_cols - 1).otherwise(0)
    )
    tile_exprs = {
        "row": F.pmod(salt + F.when(is_source, replica_id).otherwise(0), num_rows),
        "column": F.pmod(
            salt + F.when(is_source, 0).otherwise(replica_id - num_rows + 1), num_cols
        ),
        "holds": is_source,
        "asks": is_uncovered & ((replica_id == 0) | ~is_source),
    }
    skewed_df = stored(segments_df.join(skewed_seeds_df, "seed")).withColumn(
        "turn", F.explode(replica_ids)
    )
    return unskewed_df.union(
        skewed_df.withColumns(tile_exprs).select(unskewed_df.columns)
    ).drop("open")


def _concat_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the ranges ``[start, start + count)`` and return the values and their offsets."""
    offsets = np.append(0, np.cumsum(counts))
    return np.arange(offsets[-1]) + (starts - offsets[:-1]).repeat(counts), offsets


def _slice_by_size(
    sizes: np.ndarray, target_size: int, may_begin: np.ndarray | bool = True
) -> Iterator[slice]:
    """Split rows into slices whose sizes sum to about ``target_size``."""
    offsets = np.maximum.accumulate((np.cumsum(sizes) - sizes) * may_begin)
    starts = np.flatnonzero(mark_run_starts(offsets // target_size)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def _filter_and_rebatch(
    batches: Iterator[Pairs], predicate: Callable
) -> Iterator[np.ndarray]:
    """Filter pairs and yield them in order in fixed-size batches; the last may be smaller."""
    buffer = np.empty((2, 0), np.int64)
    for queries, sources in batches:
        selected = np.flatnonzero(predicate(queries, sources))
        buffer = np.hstack([buffer, [queries[selected], sources[selected]]])
        while buffer.shape[1] >= _AT_ONCE:
            yield buffer[:, :_AT_ONCE]
            buffer = buffer[:, _AT_ONCE:]
    yield buffer


def _merge_seed_entries(
    seeds: np.ndarray, entries: np.ndarray, owner_ids: np.ndarray
) -> Pairs:
    """Return each seed's first-occurrence index, and the flags merged into that occurrence.

    ``owner_ids`` (documents or shards) must be ascending, with lower ids for earlier documents.
    """
    first_idx = find_first_occurrences(seeds)
    flags = entries["marks"].copy()
    duplicate_idx = np.flatnonzero(first_idx < np.arange(len(first_idx)))
    target_idx = first_idx[duplicate_idx]
    is_uncovered = flags[duplicate_idx] & _OPEN > 0
    flags[target_idx[is_uncovered]] |= _OPEN
    flags[
        target_idx[is_uncovered & (owner_ids[duplicate_idx] > owner_ids[target_idx])]
    ] |= _HELD
    flags[target_idx[flags[duplicate_idx] & _HELD > 0]] |= _HELD
    # A run of shared words starts where occurrences of a seed have different preceding words.
    prev_word_differs = (
        entries["before"][duplicate_idx] != entries["before"][target_idx]
    )
    flags[
        target_idx[prev_word_differs | (flags[duplicate_idx] & _NEEDED > 0)]
    ] |= _NEEDED
    return first_idx, flags


class _MatchSearchWorker:
    """Executor-side steps of the match search."""

    def __init__(self, matcher: "Matcher", lots: int) -> None:
        self.matcher, self.lots = matcher, lots
        self.slack = 1 - matcher.min_identity
        max_words = 2 * matcher.min_words - 1
        self.most_edits = self.slack * max_words + ROUNDING_TOLERANCE
        # ``flank`` is the passage length excluding the seed; ``band`` is the maximum shift from edits.
        self.flank = max_words - matcher.seed_words
        self.band = int(self.most_edits / max(matcher.min_identity, 0.5))
        self.side = max(self.flank + self.band, matcher.spacing)
        self.width = 2 * self.side + matcher.seed_words
        self.match = to_arrow_schema(StructType.fromDDL(_MATCH_SCHEMA))
        # ``digest`` is the context hash; ``ahead`` is a lookahead starting at the seed's last word.
        header_fields = [
            ("digest", "u8"),
            ("covered", "i4"),
            ("ahead", _HASH_DTYPE, (matcher.spacing,)),
        ]
        self.sketch = np.dtype([*header_fields, ("symbols", "u1", (self.width,))])

    def _texts(self, shard: pa.Table) -> tuple["Texts", np.ndarray]:
        """Parse the deduplicated documents in key order and compute ``covered`` for each word."""
        texts = self.matcher.parse(
            shard["data"].take(find_text_row_indices(shard)).to_pylist()
        )
        # A seed represents the following seeds in its run, up to the next waypoint.
        span = self.matcher.spacing + self.matcher.seed_words - 1
        covered = np.zeros(len(texts.words), np.int32)
        ranks = rank_documents(shard["document"]).tolist()
        for rank, ranges in zip(ranks, shard["ranges"].to_pylist(), strict=True):
            for interval in ranges or []:
                doc_covered = covered[texts.bounds[rank] : texts.bounds[rank + 1]]
                start, stop = interval["start"], interval["stop"]
                doc_covered[start:stop] = (
                    span if stop == len(doc_covered) else np.arange(stop - start, 0, -1)
                )
        covered[covered >= span] = -1
        return texts, covered

    def _keys(self, texts: "Texts") -> np.ndarray:
        """Return a key per occurrence: the bucket in the high 32 bits, a seed hash in the low 32."""
        return (texts.seeds[texts.places] >> 8) % (self.lots << 32)

    def _leads(self, texts: "Texts") -> np.ndarray:
        """Return a mask of the seeds checked even inside a shared run: one per ``spacing`` words."""
        is_sampled = np.zeros(len(texts.words) + 1, bool)
        is_sampled[self.matcher.waypoints(texts)] = is_sampled[texts.bounds] = True
        gap_starts = np.flatnonzero(is_sampled)
        spacing = self.matcher.spacing
        fill_counts = (np.diff(gap_starts) - 1) // spacing
        steps, _ = _concat_ranges(np.ones_like(fill_counts), fill_counts)
        is_sampled[gap_starts[:-1].repeat(fill_counts) + spacing * steps] = True
        return is_sampled

    def _padded(self, texts: "Texts") -> Pairs:
        """Return the word hashes with each text zero-padded, and each word's context start."""
        context_starts = np.arange(len(texts.words)) + self.side * texts.owners
        padded = np.zeros(context_starts.max(initial=0) + self.width, _HASH_DTYPE)
        padded[context_starts + self.side] = texts.words
        return padded, context_starts

    def entries(self, shard: pa.Table) -> pa.Table:
        texts, covered = self._texts(shard)
        keys = self._keys(texts)
        positions = texts.places
        doc_idx = texts.owners[texts.places]
        entries = np.empty(len(keys), _ENTRY_DTYPE)
        entries["seed"] = keys
        entries["before"] = texts.words[positions - 1 + mark_run_starts(doc_idx)]
        is_uncovered = covered[positions] >= 0
        is_sampled = self._leads(texts)[positions]
        entries["marks"] = is_uncovered * np.uint8(_OPEN) | is_sampled * np.uint8(
            _NEEDED
        )
        first_idx, entries["marks"] = _merge_seed_entries(keys, entries, doc_idx)
        distinct_idx = np.flatnonzero(first_idx == np.arange(len(first_idx)))
        return packed(shard, entries.take(distinct_idx), keys[distinct_idx] >> 32)

    def wanted(self, bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("lot")
        entries, counts = unpack_records(bucket["packed"], _ENTRY_DTYPE)
        first_idx, flags = _merge_seed_entries(
            entries["seed"], entries, bucket["lot"].to_numpy().repeat(counts)
        )
        selected = np.flatnonzero(flags[first_idx] == _OPEN | _NEEDED | _HELD)
        return route_replies(bucket, counts, selected, entries["seed"][selected])

    def sketches(self, shard: pa.Table, replies: pa.Table) -> pa.Table:
        """Sketch the selected seeds' segments, leaving indistinguishable repeated-word runs empty."""
        texts, covered = self._texts(shard)
        seeds, counts = unpack_records(replies["packed"], _HASH_DTYPE)
        selected_keys = (
            replies["bucket"].to_numpy().astype(np.uint64).repeat(counts) << 32 | seeds
        )
        positions = texts.places[
            np.flatnonzero(pc.is_in(self._keys(texts), pa.array(selected_keys)))
        ]

        run_ids = np.cumsum(mark_run_starts(texts.words), dtype=np.int32)
        is_run = run_ids[positions] == run_ids[positions + self.matcher.seed_words - 1]
        word_pos = positions - texts.bounds[texts.owners[positions]]
        is_continuation = (np.diff(positions, prepend=0) == 1) & ~mark_run_starts(
            texts.seeds[positions]
        )
        segment_starts = np.flatnonzero(
            ~(is_run & is_continuation) | (word_pos % _AT_ONCE == 0)
        )

        sketches = self._sketches(texts, covered, positions[~is_run])
        offsets = np.append(0, np.cumsum(~is_run[segment_starts]))
        columns = self._stretches(
            texts, covered, positions, np.append(segment_starts, len(positions))
        )
        columns["number"] = (
            shard["lot"][0].as_py() + texts.owners[positions[segment_starts]]
        )
        return pa.table({**columns, "context": pack_binary_array(sketches, offsets)})

    def _sketches(
        self, texts: "Texts", covered: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        padded, context_starts = self._padded(texts)
        context_starts = context_starts[positions]
        sketches = np.empty(len(positions), self.sketch)
        sketches["digest"] = hash_windows(padded, self.width)[context_starts]
        sketches["covered"] = covered[positions]
        last_word_idx = context_starts + self.side + self.matcher.seed_words - 1
        sketches["ahead"] = sliding_window_view(padded, self.matcher.spacing)[
            last_word_idx
        ]
        sketches["symbols"] = sliding_window_view(
            to_sketch_symbols(padded), self.width
        )[context_starts]
        return sketches

    @staticmethod
    def _stretches(
        texts: "Texts", covered: np.ndarray, positions: np.ndarray, offsets: np.ndarray
    ) -> dict:
        segment_starts = positions[offsets[:-1]]
        return {
            "seed": texts.seeds[segment_starts].view(np.int64),
            "word": segment_starts - texts.bounds[texts.owners[segment_starts]],
            "count": np.diff(offsets),
            "open": np.add.reduceat(
                covered[positions] >= 0, offsets[:-1], dtype=np.int64
            ),
        }

    def promising(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by(
            [(name, "ascending") for name in ("seed", "number", "word")]
        )
        sketches = (
            tile["context"].cast(pa.binary(self.sketch.itemsize)).combine_chunks()
        )
        sketches = np.ndarray(len(tile), self.sketch, sketches.buffers()[1])
        is_new_seed = mark_run_starts(tile["seed"].to_numpy())
        is_new_document = is_new_seed | mark_run_starts(tile["number"].to_numpy())
        sketch_filter = SketchFilter(
            self.matcher, sketches["symbols"], is_new_seed, is_new_document
        )
        queries = np.flatnonzero(tile["asks"])
        sources = np.flatnonzero(tile["holds"])
        sources = sources[
            find_first_occurrences(sketches["digest"][sources])
            == np.arange(len(sources))
        ]

        lookahead = sketches["ahead"], (
            sketches["covered"] - self.matcher.seed_words + 1
        ).clip(0)
        queries, sources = sketch_filter.agreeing(queries, sources, *lookahead)
        is_candidate = sketch_filter.promising(queries, sources, 2 * _AT_ONCE)
        # Filter again, since a source may only have matched queries that were just pruned.
        queries, sources = sketch_filter.agreeing(
            queries[is_candidate[queries]], sources[is_candidate[sources]], *lookahead
        )
        return tile.select(["number", "word", "count"]).take(
            np.union1d(queries, sources)
        )

    def contexts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one context row per segment in each distinct document's ``stretches``."""
        for batch in batches:
            for chunk in _slice_by_size(
                pc.binary_length(batch["data"]).to_numpy(), _LOT_BYTES
            ):
                yield from self._contexts(
                    batch[chunk].take(find_text_row_indices(batch[chunk]))
                )

    def _contexts(self, shard: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts, covered = self._texts(shard)
        is_sampled, (padded, context_starts) = self._leads(texts), self._padded(texts)
        doc_idx = pc.list_parent_indices(shard["stretches"]).to_numpy()
        word_pos, counts = (
            field.to_numpy() for field in shard["stretches"].flatten().flatten()
        )
        segment_starts = texts.bounds[doc_idx] + word_pos
        lengths = counts + self.width - 1
        for chunk in _slice_by_size(lengths, _AT_ONCE * self.width):
            positions, offsets = _concat_ranges(segment_starts[chunk], counts[chunk])
            fields = (
                *self.matcher.located(texts, positions),
                covered[positions],
                is_sampled[positions],
            )
            context_idx, context_offsets = _concat_ranges(
                context_starts[segment_starts[chunk]], lengths[chunk]
            )
            columns = self._stretches(texts, covered, positions, offsets)
            columns["number"] = shard["number"].take(doc_idx[chunk])
            columns["context"] = pack_binary_array(padded[context_idx], context_offsets)
            columns["places"] = pack_binary_array(
                np.rec.fromarrays(fields, dtype=_OCCURRENCE_DTYPE), offsets
            )
            yield pa.record_batch(
                {**columns, "document": shard["document"].take(doc_idx[chunk])}
            )

    def matches(self, tile: pa.Table) -> pa.Table:
        order = np.lexsort(
            [tile[name].to_numpy() for name in ("word", "number", "seed")]
        )
        seeds, counts = (tile[name].to_numpy()[order] for name in ("seed", "count"))
        chunks = _slice_by_size(counts, _TILE, may_begin=mark_run_starts(seeds))
        return pa.concat_tables(
            self._matches(tile.take(order[chunk])) for chunk in chunks
        )

    def _matches(self, tile: pa.Table) -> pa.Table:
        occurrences, counts = unpack_records(tile["places"], _OCCURRENCE_DTYPE)
        word_pos, since, until, covered, is_sampled = (
            occurrences[name].copy() for name in _OCCURRENCE_DTYPE.names
        )
        row_idx = np.arange(len(tile)).repeat(counts)
        seeds, doc_numbers, is_query, is_source = (
            tile[name].to_numpy()[row_idx]
            for name in ("seed", "number", "asks", "holds")
        )
        words, lengths = unpack_records(tile["context"], _HASH_DTYPE)
        context_starts, _ = _concat_ranges(np.cumsum(lengths) - lengths, counts)
        contexts = sliding_window_view(words, self.width)[context_starts]
        source_idx = np.flatnonzero(is_source)
        bounds = self.width * np.arange(len(source_idx) + 1)
        source_idx = source_idx[
            np.unique(
                find_first_occurrences(
                    pack_binary_array(contexts[source_idx].ravel(), bounds)
                )
            )
        ]

        is_new_seed = mark_run_starts(seeds)
        pair_filter = CandidateFilter(
            self.matcher,
            contexts,
            word_pos,
            is_new_seed,
            is_new_seed | mark_run_starts(doc_numbers),
        )
        prev_words = contexts[:, self.side - 1].copy()

        def can_extend_coverage(queries: np.ndarray, sources: np.ndarray) -> np.ndarray:
            """Return a mask of the pairs that match at the query's first word not yet ``covered``."""
            # If the preceding words also match, an earlier seed in the run handles the pair.
            mask = is_sampled[queries] | (prev_words[queries] != prev_words[sources])
            eligible = np.flatnonzero(mask)
            first_uncovered = self.side + covered[queries[eligible]].clip(0, self.side)
            mask[eligible] = (
                contexts[queries[eligible], first_uncovered]
                == contexts[sources[eligible], first_uncovered]
            )
            return mask

        candidates = pair_filter.pairs(
            np.flatnonzero(is_query & (covered >= 0)),
            source_idx,
            _AT_ONCE,
            can_extend_coverage,
        )
        row_pairs, match_rows = [], []
        for queries, sources in _filter_and_rebatch(candidates, can_extend_coverage):
            lookahead = contexts[queries, self.side :]
            is_equal = (lookahead == contexts[sources, self.side :]) & (lookahead != 0)
            run_lengths = np.where(
                is_equal.all(1), is_equal.shape[1], is_equal.argmin(1)
            )
            extending = np.flatnonzero(run_lengths > covered[queries])
            alignable = extending[
                self._within_edits(
                    contexts[queries[extending]], contexts[sources[extending]]
                )
            ]
            queries, sources, run_lengths = (
                queries[alignable],
                sources[alignable],
                run_lengths[alignable],
            )
            for query, source, run_length in zip(
                queries.tolist(), sources.tolist(), run_lengths.tolist(), strict=True
            ):
                if run_length <= covered[query]:
                    continue
                for passage in self._aligned(
                    contexts[query], contexts[source], word_pos[query], word_pos[source]
                ):
                    covered[query] = passage[1] - word_pos[query]
                    bounds = since[query], until[query], since[source], until[source]
                    match_rows.append(
                        (word_pos[query], word_pos[source], *bounds, *passage)
                    )
                    row_pairs.append((row_idx[query], row_idx[source]))
        queries, sources = map(
            tile["document"].take, np.array(row_pairs, np.int64).reshape(-1, 2).T
        )
        matches = rows_to_table(match_rows, self.match)
        return matches.append_column("document", queries).append_column(
            "source", sources
        )

    def _within_edits(self, queries: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs whose edit distance allows a passage around the seed."""
        right = np.s_[:, -self.side :]
        left = np.s_[:, self.side - 1 :: -1]
        right_excess, left_excess = (
            self._excess(queries[side], sources[side]) for side in (right, left)
        )
        left_excess = np.minimum.accumulate(left_excess[::-1])[::-1]
        min_left_words = (
            self.matcher.min_words
            - self.matcher.seed_words
            - np.arange(len(left_excess))
        ).clip(0)
        return (right_excess + left_excess[min_left_words]).min(
            0
        ) <= self.slack * self.matcher.seed_words + ROUNDING_TOLERANCE

    def _excess(self, queries: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Return edit distance minus the length-based budget for each prefix ending in a match."""
        queries, sources = queries.T.copy(), np.pad(
            sources.T.copy(), ((self.band, 0), (0, 0))
        )
        # Use fixed-point costs (sixteenths of an edit), as small integers are faster than floats.
        scale = np.min_scalar_type(-32 * self.width).type(16)
        shifts = (
            np.arange(-self.band, self.band + 1, dtype=scale.dtype)[:, None] * scale
        )
        # The DP row stores edits minus the shift, so a deletion leaves the value unchanged.
        correction = shifts - np.ceil(self.slack * shifts.clip(0)).astype(scale.dtype)
        dp_row, active_idx = (np.abs(shifts) - shifts).repeat(
            queries.shape[1], 1
        ), np.arange(queries.shape[1])
        excess = np.full((self.flank + 1, len(active_idx)), np.inf, np.float32)
        excess[0] = 0
        for i in range(self.flank):
            costs = (queries[i] != sources[i : i + len(shifts)]).astype(scale.dtype)
            insertion_costs = dp_row[1:] + 2 * scale
            costs *= scale
            dp_row += costs
            costs *= self.width
            costs += dp_row
            costs += correction
            edits = costs.min(0) / scale
            excess[i + 1, active_idx] = np.where(
                queries[i], edits - self.slack * (i + 1), np.inf
            )
            np.minimum(dp_row[:-1], insertion_costs, out=dp_row[:-1])
            for prev_diagonal, diagonal in pairwise(dp_row):
                np.minimum(prev_diagonal, diagonal, out=diagonal)
            is_active = ((dp_row + correction).min(0) <= self.most_edits * scale) & (
                queries[i] != 0
            )
            if not is_active.any():
                break
            if 2 * is_active.sum() < len(active_idx):
                queries, sources, dp_row = (
                    array.compress(is_active, 1) for array in (queries, sources, dp_row)
                )
                active_idx = active_idx[is_active]
        return excess

    def _aligned(
        self, query: np.ndarray, source: np.ndarray, query_pos: int, source_pos: int
    ) -> list[tuple]:
        anchor = min(int(query_pos), self.side), min(int(source_pos), self.side)
        query, source = (
            context[self.side - left_words : context.nonzero()[0][-1] + 1].tolist()
            for context, left_words in zip((query, source), anchor, strict=True)
        )
        offsets = np.repeat([query_pos - anchor[0], source_pos - anchor[1]], 2)
        thresholds = self.matcher.min_words, self.matcher.min_identity
        alignments = align_chain(query, source, [anchor], *thresholds)
        return [
            (*(offsets + alignment[:4]).tolist(), alignment.identity)
            for alignment in alignments
        ]
