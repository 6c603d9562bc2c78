"""Exact top-k inner product search over a table of M-trees.

Vectors are partitioned evenly into shards, regardless of id or value, and one tree is built per
shard. Each task searches one tree for one block of queries; the per-tree results are then merged.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from advertide.llm.frames import stored
from advertide.llm.mtree import BestFirstSearch, MTree

_TREE_COLUMNS = ("page", "child", "radius", "parent_distance", "vec_id")
_ENTRY_SCHEMA = """page long, child long, radius double, parent_distance double, vec_id long,
    vector array<double>, tree int"""
_RESULT_SCHEMA = "query_id long, query_hash long, vec_id long, score long"

_QUERY_BATCH_SIZE = 1024
_FLOAT32_MAX = float(np.finfo(np.float32).max)


def quantise_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return (vec_id, vector) rows, mapping each ``embedding`` component to ``floor(scale * x)``.

    Rows are dropped if the id or embedding is null, or if any component is null or not a finite
    single-precision number. Other columns are ignored.
    """
    is_valid = F.forall("embedding", lambda x: F.abs(x) <= _FLOAT32_MAX)
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # Spark's built-in floor returns a long, which would overflow for large components.
    vector = F.transform(scaled, lambda x: F.rint(x) - (F.rint(x) > x).cast("double"))
    valid_df = embeddings.filter(F.col("vec_id").isNotNull() & is_valid)
    return valid_df.select(F.col("vec_id").cast("long"), vector.alias("vector"))


@dataclass(frozen=True)
class VectorIndex:
    """A sharded index of ``trees`` M-trees, with all page ``entries`` in one persistable table."""

    entries: DataFrame
    trees: int

    @classmethod
    def build(
        cls, vectors: DataFrame, vectors_per_tree: int = 8192, page_size: int = 128
    ) -> "VectorIndex":
        """Index the output of ``quantise_embeddings``. Duplicate rows are separate candidates."""
        if page_size < 2:
            raise ValueError("a page must hold at least two entries")
        n_trees = max(1, math.ceil(vectors.count() / vectors_per_tree))
        shards = vectors.repartition(n_trees).withColumn("tree", F.spark_partition_id())
        entries = shards.mapInArrow(
            lambda shard: _build_tree_entries(shard, page_size), _ENTRY_SCHEMA
        )
        return cls(stored(entries), n_trees)

    def top_k(
        self, queries: DataFrame, k: int = 10, queries_per_block: int = 32_768
    ) -> DataFrame:
        """Return the top ``k`` matches per quantised query as (query_id, rank, vec_id, score) rows.

        Rows with the query's own id are excluded, and ties are broken by the smaller id. A query
        with fewer than ``k`` candidates returns them all. Identical queries are deduplicated;
        distinct queries that share an id are ranked separately. Short vectors are zero-padded, and
        scores are clamped to the long range. The result is empty without queries or candidates.
        """
        unique_queries = stored(
            queries.distinct().withColumn("query_hash", F.xxhash64("vec_id", "vector"))
        )
        n_blocks = max(1, math.ceil(unique_queries.count() / queries_per_block))
        tree_queries = unique_queries.withColumn(
            "block", F.pmod("query_hash", F.lit(n_blocks)).cast("int")
        )
        tree_queries = _replicate_rows(tree_queries, "tree", self.trees)
        results = (
            _replicate_rows(self.entries, "block", n_blocks)
            .groupBy("tree", "block")
            .cogroup(tree_queries.groupBy("tree", "block"))
            .applyInArrow(
                lambda entries, block: _search_tree(entries, block, k), _RESULT_SCHEMA
            )
        )
        rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
            F.desc("score"), "vec_id"
        )
        ranked = results.withColumn("rank", F.row_number().over(rank_window))
        return ranked.filter(ranked["rank"] <= k).select(
            "query_id", "rank", "vec_id", "score"
        )


def _replicate_rows(df: DataFrame, index_col: str, n_replicas: int) -> DataFrame:
    return df.withColumn(
        index_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )


def _to_matrices(*tables: pa.Table) -> Iterator[np.ndarray]:
    """Yield one matrix of row vectors per table, zero-padded to a common width."""
    lengths = [pc.list_value_length(table["vector"]).to_numpy() for table in tables]
    columns = np.arange(max(length.max(initial=1) for length in lengths))
    for table, length in zip(tables, lengths, strict=True):
        matrix = np.zeros((len(length), len(columns)))
        matrix[columns < length[:, None]] = pc.list_flatten(table["vector"]).to_numpy()
        yield matrix


def _build_tree_entries(
    batches: Iterable[pa.RecordBatch], page_size: int
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    shard = pa.Table.from_batches(batches)
    tree = MTree.of(shard["vec_id"].to_numpy(), *_to_matrices(shard), page_size)
    n_entries, width = tree.vector.shape
    offsets = np.arange(n_entries + 1, dtype=np.int32) * width
    vectors = pa.ListArray.from_arrays(offsets, tree.vector.ravel())
    tree_ids = pa.repeat(shard["tree"][0], n_entries)
    yield pa.record_batch({**vars(tree), "vector": vectors, "tree": tree_ids})


def _search_tree(entries: pa.Table, block: pa.Table, k: int) -> pa.Table:
    results = [(np.empty(0, np.int64),) * 3]
    if entries.num_rows and block.num_rows:
        entries = entries.sort_by("page")
        vectors, queries = _to_matrices(entries, block)
        tree = MTree(*(entries[name].to_numpy() for name in _TREE_COLUMNS), vectors)
        query_ids = block["vec_id"].to_numpy()
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            query_idx, ids, scores = BestFirstSearch(
                tree, query_ids[batch], queries[batch], k
            ).run()
            results.append((start + query_idx, ids, scores))
    query_idx, ids, scores = map(np.concatenate, zip(*results, strict=True))
    return pa.table(
        [
            block["vec_id"].take(query_idx),
            block["query_hash"].take(query_idx),
            ids,
            scores,
        ],
        names=["query_id", "query_hash", "vec_id", "score"],
    )
