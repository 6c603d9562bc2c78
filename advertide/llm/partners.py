"""Match each minimizer to one earlier occurrence, and chain the matches per document and source.

Each shard (``lot``) emits only its first occurrence of each seed hash and each context hash
(``sequel``). A bucket therefore receives a key at most once per shard, however many documents
contain it. Occurrences of keys repeated within a shard are routed back to it through a dedicated
bucket, which avoids rescanning its texts.
"""

from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from advertide.llm.frames import stored
from advertide.llm.lots import (
    TextShards,
    find_first_occurrences,
    packed,
    route_replies,
    rows_to_table,
    find_text_row_indices,
    unpack_records,
)
from advertide.llm.sliding import mark_run_starts

if TYPE_CHECKING:
    from advertide.llm.passages import Matcher

CHAIN_SCHEMA = """words: array<int>, source_words: array<int>,
    since: int, until: int, source_since: int, source_until: int"""

_NUMBERED_CHAIN_SCHEMA = f"{CHAIN_SCHEMA}, number: long, source_number: long"
# The low bit tags the key type: seed keys are odd and context keys are even.
_OCCURRENCE_DTYPE = np.dtype(
    [("key", "u8"), ("number", "i8"), ("word", "i4"), ("since", "i4"), ("until", "i4")]
)


def find_initial_chains(shards: TextShards, matcher: "Matcher") -> DataFrame:
    """Materialize one row per chain between a ``document`` and an earlier ``source``."""
    worker = _ChainSearchWorker(matcher, buckets=1 + shards.count // 2)
    replies = shards.answers(worker.offers, worker.earliest).groupBy("lot")
    chains = stored(
        replies.applyInArrow(lambda group: worker.chains(group), _NUMBERED_CHAIN_SCHEMA)
    )
    sources = shards.numbers.withColumnsRenamed(
        {"document": "source", "number": "source_number"}
    )
    chains = chains.join(sources, "source_number").join(shards.numbers, "number")
    return stored(chains.drop("number", "source_number"))


class _ChainSearchWorker:
    """Executor-side steps of the chain search."""

    def __init__(self, matcher: "Matcher", buckets: int) -> None:
        self.matcher, self.buckets = matcher, buckets
        self.chain = to_arrow_schema(StructType.fromDDL(_NUMBERED_CHAIN_SCHEMA))

    def _places(self, shard: pa.Table) -> np.ndarray:
        """Return the minimizers in order, keyed by seed hash and then again by context hash."""
        seeds = self.matcher.seeds(
            *shard["data"].take(find_text_row_indices(shard)).to_pylist()
        )
        occurrences = np.empty((2, len(seeds)), _OCCURRENCE_DTYPE)
        occurrences["key"] = seeds["seed"] | 1, seeds["sequel"] & ~np.uint64(1)
        occurrences["number"] = shard["lot"][0].as_py() + seeds["text"]
        for field in ("word", "since", "until"):
            occurrences[field] = seeds[field]
        return occurrences.ravel()

    def offers(self, shard: pa.Table) -> pa.Table:
        occurrences = self._places(shard)
        first_idx = find_first_occurrences(occurrences["key"])
        is_repeated = first_idx < np.arange(len(occurrences))
        distinct = occurrences.compress(~is_repeated)
        is_repeated[first_idx[is_repeated]] = True
        shared = packed(shard, distinct, (distinct["key"] >> 32) % self.buckets)
        local = packed(
            shard,
            occurrences.compress(is_repeated),
            np.full(is_repeated.sum(), self._own_bucket(shard)),
        )
        return pa.concat_tables([shared, local])

    def _own_bucket(self, table: pa.Table) -> int:
        return self.buckets + table["lot"][0].as_py()

    def earliest(self, bucket: pa.Table) -> pa.Table:
        """Route each later occurrence of a key back to its shard, paired with the first one."""
        if bucket["bucket"][0].as_py() == self._own_bucket(bucket):
            return bucket
        bucket = bucket.sort_by("lot")
        occurrences, sizes = unpack_records(bucket["packed"], _OCCURRENCE_DTYPE)
        first_idx = find_first_occurrences(occurrences["key"])
        duplicate_idx = np.flatnonzero(first_idx < np.arange(len(first_idx)))
        pair_idx = np.column_stack([first_idx[duplicate_idx], duplicate_idx]).ravel()
        return route_replies(
            bucket, sizes, duplicate_idx.repeat(2), occurrences.take(pair_idx)
        )

    def chains(self, replies: pa.Table) -> pa.Table:
        """Chain each minimizer to the first occurrence of its context, falling back to its seed."""
        records, _ = unpack_records(replies["packed"], _OCCURRENCE_DTYPE)
        records = records.take(
            np.lexsort((records["key"] & 1, records["word"], records["number"]))
        )
        first_idx = find_first_occurrences(records["key"])
        doc_numbers = records["number"]
        order = np.flatnonzero(doc_numbers[first_idx] != doc_numbers)
        order = order[
            mark_run_starts(doc_numbers[order])
            | mark_run_starts(records["word"][order])
        ]
        order = order[np.lexsort((doc_numbers[first_idx[order]], doc_numbers[order]))]

        doc = records.take(order)
        source = records.take(first_idx[order])
        bounds = (side[field] for side in (doc, source) for field in ("since", "until"))
        matches = np.column_stack([doc["word"], source["word"], *bounds]).tolist()
        pairs = np.column_stack([doc["number"], source["number"]])
        starts = np.flatnonzero(
            mark_run_starts(doc["number"]) | mark_run_starts(source["number"])
        )
        chains = [
            (*chain, *pairs[start].tolist())
            for start, stop in pairwise([*starts.tolist(), len(order)])
            for chain in self.matcher.chains(matches[start:stop])
        ]
        return rows_to_table(chains, self.chain)
