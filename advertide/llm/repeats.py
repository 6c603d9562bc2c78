"""Exact substring deduplication: remove every long repeated byte string using suffix arrays.

A suffix array of the whole corpus is too large for one task, and arbitrary sharding misses
duplicates across shards, so shards are built by content-defined chunking. Each window of
``min_bytes`` has an anchor (its minimizer, the substring with the smallest hash), and consecutive
windows with the same anchor form a chunk. Identical windows have identical anchors, and all chunks
for an anchor go to one shard. Within a shard, a window is a duplicate if and only if its suffix
shares a prefix of ``min_bytes`` with an adjacent entry in the suffix array.

Three optimisations bound the work without changing the result. Anchors that occur once have no
duplicates, so most of the corpus is never sorted. Identical chunks are deduplicated before sorting.
Chunks whose anchor is too frequent for one shard are split again using longer anchors.
"""

import hashlib
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertide.llm.frames import (
    encode_documents,
    let,
    apply_text_udf,
    materialise_duplicate_key_rows,
    stored,
    text_or_empty,
    join_findings,
)
from advertide.llm.ranges import merge_ranges, ranges_or_empty, remove_byte_ranges
from advertide.llm.sliding import find_minimizers, mark_run_starts, hash_windows
from advertide.llm.suffix_array import build_plcp_array, build_suffix_array
from advertide.operators.sizing import broadcast_if_small

_CHUNKS_SCHEMA = "array<struct<anchor: long, recurs: boolean, digest: binary, start: int, size: int>>"
_WINDOW_BATCH_SIZE = 2**18
_WINDOWS_PER_CHUNK = 1024
_NARROWING = 20


def cut_pieces(data: bytes, length: int, choices: int) -> list[tuple]:
    """Split ``data`` into chunks so that each ``length``-byte window is in exactly one chunk.

    Each window has ``choices`` candidate anchors. ``recurs`` flags an anchor that repeats within
    its chunk, as in periodic text, in which case the chunk may contain internal duplicates.
    """
    chunks = []
    for offset in range(0, len(data) - length + 1, _WINDOW_BATCH_SIZE):
        batch = data[offset : offset + _WINDOW_BATCH_SIZE + length - 1]
        hashes = hash_windows(np.frombuffer(batch, np.uint8), length - choices + 1)
        positions = find_minimizers(hashes, choices)
        anchors = hashes[positions].view(np.int64)
        run_starts = np.flatnonzero(mark_run_starts(anchors)).tolist()
        for run_start, run_stop in zip(
            run_starts, [*run_starts[1:], len(anchors)], strict=True
        ):
            for start in range(run_start, run_stop, _WINDOWS_PER_CHUNK):
                last = min(run_stop, start + _WINDOWS_PER_CHUNK) - 1
                chunk = batch[start : last + length]
                recurs = positions.item(start) < positions.item(last)
                digest = hashlib.sha256(chunk).digest()[:16]
                chunks.append(
                    (
                        anchors.item(run_start),
                        recurs,
                        digest,
                        offset + start,
                        len(chunk),
                    )
                )
    return chunks


def find_repeats_in_shard(chunks: pa.Table, length: int) -> pa.Table:
    """Return the ranges of each chunk (digest, data) covered by windows duplicated in the shard."""
    contents = chunks["data"].to_pylist()
    sizes = np.array([len(content) for content in contents])
    offsets = (sizes + 1).cumsum() - sizes - 1
    # Shift byte values by 2 to reserve 0 for the end sentinel and 1 for the separator.
    text = np.frombuffer(b" ".join([*contents, b" "]), np.uint8).astype(np.uint16) + 2
    text[offsets + sizes], text[-1] = 1, 0

    suffixes = build_suffix_array(text)
    is_repeated = build_plcp_array(text, suffixes) >= length
    is_repeated[suffixes[:-1].compress(is_repeated.take(suffixes[1:]))] = True
    # Exclude windows that span a separator, since they do not belong to any chunk.
    is_repeated[(offsets + sizes)[:, None] - np.arange(length)] = False

    run_starts, run_stops = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    chunk_ids = offsets.searchsorted(run_starts, "right") - 1
    return pa.table(
        {
            "key": chunks["digest"].take(chunk_ids),
            "start": (run_starts - offsets[chunk_ids]).astype(np.int32),
            "stop": (run_stops - offsets[chunk_ids] + length - 1).astype(np.int32),
        }
    )


@dataclass(frozen=True)
class ExactSubstringDeduplicator:
    """Removes duplicate substrings of at least ``min_bytes`` UTF-8 bytes from (doc_id, text) rows.

    Every occurrence is removed, including the first. Occurrences may be in the same document and
    may overlap, but never span two documents. Each anchor contributes at most ``shard_bytes`` to a
    shard, and shards average half that size. A task needs about 60 times its shard size in memory.
    """

    min_bytes: int = 400
    shard_bytes: int = 2 * 2**20

    def remove(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``removed_ranges`` (merged byte ranges) and ``kept`` (remaining bytes).

        ``kept`` is binary because a range may end inside a multi-byte character. Nothing is
        removed from null, empty or short texts. Each row is a separate document, even if its id is
        null or duplicated, so identical rows count as duplicates of each other. Empty input gives
        empty output, and other columns pass through.
        """
        texts = encode_documents(documents).withColumnRenamed("document", "key")
        ranges = self._repeated_ranges(texts, choices=math.ceil(0.75 * self.min_bytes))
        findings = stored(
            merge_ranges(ranges, "key").withColumnRenamed("key", "document")
        )

        def build_output_columns(finding: Column) -> dict[str, Column]:
            removed_ranges = ranges_or_empty(finding.ranges)
            kept_bytes = let(
                text_or_empty().cast("binary"),
                lambda data: remove_byte_ranges(data, removed_ranges),
            )
            return {"removed_ranges": removed_ranges, "kept": kept_bytes}

        return join_findings(documents, findings, build_output_columns)

    def _repeated_ranges(self, texts: DataFrame, choices: int) -> DataFrame:
        """Return rows (key, start, stop) covering exactly the duplicate windows in texts (key, data)."""
        length = self.min_bytes
        chunks_col = apply_text_udf(
            partial(cut_pieces, length=length, choices=choices),
            _CHUNKS_SCHEMA,
            texts.data,
        )
        occurrences = 1 + F.col("recurs").cast("int")
        locations = materialise_duplicate_key_rows(
            texts.select("key", F.inline(chunks_col)), "anchor", occurrences
        )
        chunks = stored(_deduplicate_chunks(locations, texts))

        anchor_bytes = chunks.groupBy("anchor").agg(F.sum("size").alias("load"))
        # Stop splitting at choices == 1: the anchor is a whole window and has few distinct chunks.
        hot_anchors = stored(
            anchor_bytes.filter(
                (anchor_bytes["load"] > self.shard_bytes) & F.lit(choices > 1)
            )
        )
        hot_anchors = broadcast_if_small(hot_anchors)
        num_shards = (
            2 * (chunks.agg(F.sum("size")).first()[0] or 0) // self.shard_bytes + 1
        )
        chunk_ranges = (
            chunks.join(hot_anchors, "anchor", "left_anti")
            .select(
                F.pmod(F.xxhash64("anchor"), F.lit(num_shards)).alias("shard"),
                "digest",
                "data",
            )
            .groupBy("shard")
            .applyInArrow(
                lambda shard: find_repeats_in_shard(shard, length),
                "key binary, start int, stop int",
            )
            .union(chunks.filter("copies > 1").select("digest", F.lit(0), "size"))
        )
        if not hot_anchors.isEmpty():
            hot_chunks = chunks.join(hot_anchors, "anchor").select(
                F.col("digest").alias("key"), "data"
            )
            chunk_ranges = chunk_ranges.union(
                self._repeated_ranges(hot_chunks, math.ceil(choices / _NARROWING))
            )

        duplicate_ranges = stored(chunk_ranges.toDF("digest", "since", "until"))
        return locations.join(duplicate_ranges, "digest").select(
            "key",
            (locations.start + duplicate_ranges.since).alias("start"),
            (locations.start + duplicate_ranges.until).alias("stop"),
        )


def _deduplicate_chunks(locations: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct chunk with its ``copies`` count and ``data`` from one occurrence."""
    first_location = F.min(F.struct("key", "start")).alias("first")
    chunk = F.struct("anchor", "digest", "size", "copies", "first.start")
    chunks_by_key = (
        locations.groupBy("anchor", "digest", "size")
        .agg(F.count("*").alias("copies"), first_location)
        .groupBy("first.key")
        .agg(F.collect_list(chunk).alias("pieces"))
    )

    def extract_chunks(data: Column) -> Column:
        def attach_data(chunk: Column) -> Column:
            return chunk.withField(
                "data", F.substring(data, chunk.start + 1, chunk.size)
            )

        return F.transform("pieces", attach_data)

    # distinct() is needed because fully duplicated input rows would each emit the same chunks.
    return (
        texts.join(chunks_by_key, "key")
        .select(F.inline(let(texts.data, extract_chunks)))
        .distinct()
    )
