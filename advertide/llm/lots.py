"""Range-partition texts into shards that communicate by exchanging packed records.

Per-word records are too small to justify a row each, so each shard packs its records by bucket.
Each bucket replies to the shards that wrote to it, and the replies can then be cogrouped with the
shard's texts. The ``lot`` column holds the shard id.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from advertide.llm.frames import (
    align_join_key_type,
    stored,
    stored_meanwhile,
    exclusive_prefix_sum,
)
from advertide.llm.sliding import mark_run_starts, hash_windows

_PACKED_SCHEMA = "lot long, bucket long, packed binary"


class TextShards:
    """Texts (document, data) partitioned into shards of about ``lot_bytes`` bytes.

    ``numbers`` assigns each document a ``number`` that increases with its key and is consecutive
    within a shard. A shard's id is the number of its first document.
    """

    def __init__(self, texts: DataFrame, lot_bytes: int, lots_per_range: int) -> None:
        sizes_df = stored(texts.select("document", F.length("data").alias("size")))
        self.key = texts.schema["document"].dataType.simpleString()
        self.texts = align_join_key_type(texts, "document", sizes_df)
        self.bytes = sizes_df.agg(F.sum("size")).first()[0] or 0
        self.count = 1 + self.bytes // lot_bytes

        partitioned_df = sizes_df.distinct().repartitionByRange(
            1 + self.count // lots_per_range, "document"
        )
        partition_offset = F.shiftleft(F.spark_partition_id().cast("long"), 32)
        window = Window.partitionBy("base").orderBy("document")
        numbered_df = stored(
            partitioned_df.withColumn("base", partition_offset)
        ).select(
            "document",
            (F.col("base") + F.row_number().over(window)).alias("number"),
            (
                F.col("base")
                + F.floor(exclusive_prefix_sum("size", window) / lot_bytes)
            ).alias("part"),
        )
        numbered_df = stored(numbered_df)
        self.numbers = numbered_df.drop("part")
        boundaries_df = numbered_df.groupBy("part").agg(
            F.min(F.struct("number", "document")).alias("first")
        )
        self._firsts = boundaries_df.select("first.*").toArrow().sort_by("number")

    def _lot(self) -> Column:
        """Look up the shard id by binary search on the shard boundaries to avoid joining the texts."""
        boundaries = self._firsts

        def lookup_shard_id(documents: pa.Array) -> pa.Array:
            boundary_ranks, ranks = np.split(
                rank_documents(boundaries["document"], documents), [len(boundaries)]
            )
            return (
                boundaries["number"]
                .take(boundary_ranks.searchsorted(ranks, "right") - 1)
                .combine_chunks()
            )

        return F.arrow_udf(lookup_shard_id, "long")("document")

    def _by_lot(self, metadata_df: DataFrame | None) -> GroupedData:
        df = self.texts
        if metadata_df is not None:
            df = df.unionByName(metadata_df, allowMissingColumns=True)
        return df.withColumn("lot", self._lot()).groupBy("lot")

    def answers(
        self,
        request_fn: Callable[[pa.Table], pa.Table],
        reply_fn: Callable[[pa.Table], pa.Table],
        metadata_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``request_fn`` per shard, then ``reply_fn`` per bucket, and return packed replies.

        Rows of ``metadata_df`` are routed to their ``document``'s shard with null ``data``.
        """
        requests_df = self._by_lot(metadata_df).applyInArrow(
            lambda shard: request_fn(shard), _PACKED_SCHEMA
        )
        return requests_df.groupBy("bucket").applyInArrow(
            lambda bucket: reply_fn(bucket), _PACKED_SCHEMA
        )

    def exchange(
        self,
        request_fn: Callable[[pa.Table], pa.Table],
        reply_fn: Callable[[pa.Table], pa.Table],
        combine_fn: Callable[[pa.Table, pa.Table], pa.Table],
        output_schema: str,
        metadata_df: DataFrame | None = None,
    ) -> DataFrame:
        """Cogroup each shard's texts and replies, apply ``combine_fn`` and materialise the result."""
        with stored_meanwhile(
            self.answers(request_fn, reply_fn, metadata_df)
        ) as replies_df:
            cogrouped = self._by_lot(metadata_df).cogroup(replies_df.groupBy("lot"))
            return stored(
                cogrouped.applyInArrow(
                    lambda shard, replies: combine_fn(shard, replies), output_schema
                )
            )


def rank_documents(*documents: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the zero-based dense rank of each document key across all the arrays."""
    key_tables = [pa.table(keys.flatten(), ["id", "hash"]) for keys in documents]
    id_ranks, hash_ranks = (
        pc.rank(field, null_placement="at_start", tiebreaker="dense").to_numpy()
        for field in pa.concat_tables(key_tables, promote_options="permissive").columns
    )
    return np.unique(id_ranks << 32 | hash_ranks, return_inverse=True)[1]


def find_text_row_indices(shard: pa.Table) -> np.ndarray:
    """Return the index of one row with non-null ``data`` per document, in key order."""
    row_idx = np.flatnonzero(shard["data"].is_valid())
    return row_idx[
        np.unique(rank_documents(shard["document"])[row_idx], return_index=True)[1]
    ]


def find_first_occurrences(keys: np.ndarray | pa.Array) -> np.ndarray:
    """For each element of ``keys``, return the index of its first occurrence."""
    if isinstance(keys, np.ndarray):
        # Sorting is much faster than dictionary encoding, and finds the few possible duplicates.
        first_idx = np.arange(len(keys))
        index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
        sort_keys = hash_windows(keys, 1) & ~index_mask | first_idx.view(np.uint64)
        sort_keys.sort()
        matches_prev = ~mark_run_starts(sort_keys | index_mask)
        candidate_idx = (
            sort_keys[matches_prev | np.roll(matches_prev, -1)] & index_mask
        ).view(np.int64)
        first_idx[candidate_idx] = candidate_idx[
            find_first_occurrences(pa.array(keys[candidate_idx]))
        ]
        return first_idx
    codes = pc.dictionary_encode(keys).indices.to_numpy()
    return np.flatnonzero(mark_run_starts(np.maximum.accumulate(codes))).take(codes)


def pack_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into an Arrow binary array, split at the given element offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def packed(shard: pa.Table, records: np.ndarray, buckets: np.ndarray) -> pa.Table:
    """Pack a shard's records into one row per bucket."""
    buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(buckets, kind="stable")
    bucket_starts = np.flatnonzero(mark_run_starts(buckets[order]))
    return pa.table(
        {
            "lot": pa.repeat(shard["lot"][0], len(bucket_starts)),
            "bucket": buckets[order[bucket_starts]].astype(np.int64),
            "packed": pack_binary_array(
                records.take(order), np.append(bucket_starts, len(order))
            ),
        }
    )


def unpack_records(
    column: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into its records and the record count of each row."""
    counts = pc.binary_length(column).to_numpy() // dtype.itemsize
    return np.frombuffer(b"".join(column.to_pylist()), dtype), counts


def route_replies(
    bucket: pa.Table, counts: np.ndarray, request_idx: np.ndarray, replies: np.ndarray
) -> pa.Table:
    """Route each reply to the shard that sent the unpacked record at its ``request_idx``."""
    offsets = request_idx.searchsorted(np.append(0, np.cumsum(counts)))
    reply_table = bucket.drop("packed").append_column(
        "packed", pack_binary_array(replies, offsets)
    )
    return reply_table.filter(np.diff(offsets) > 0)


def rows_to_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table(list(zip(*rows, strict=True)) or [[]] * len(schema), schema=schema)
