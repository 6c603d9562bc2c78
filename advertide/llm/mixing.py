"""Mix sources to target weights by systematic sampling, with built-in functions only.

Each document in a source is assigned a consecutive interval whose length is its expected number of
copies. After a random offset is applied, a document is emitted once per integer in its interval,
so its copy count is its expectation rounded down or up. Because documents are ordered by size, a
source's sampled word count differs from its target by less than its longest document.

No source is ever sorted in a single task. Positions are computed from prefix sums at three bounded
levels: sizes within a source, hash buckets within a size, and documents within a bucket. Duplicate
texts are distributed across buckets by their ids.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advertide.llm.frames import (
    align_join_key_type,
    stored,
    exclusive_prefix_sum,
    text_or_empty,
    make_temp_column_name,
)
from advertide.llm.ranges import WHITESPACE
from advertide.operators.sizing import broadcast_if_small

# Maps the ``source`` column to a weight. Expects a DataFrame with one row per source.
Weights = Callable[[Column], Column]

# Rates and offsets are fixed-point, so that their sums are exact at any position.
_RATE_TYPE = "decimal(20, 12)"
_POSITION_TYPE = "decimal(15, 0)"


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. The key None matches documents with a null source."""

    def get_weight(source: Column) -> Column:
        cases = (
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(float(default)))

    return get_weight


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin to the sources, ordered by code point with nulls last."""

    def get_weight(source: Column) -> Column:
        index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.lit([float(weight) for weight in weights])[index % len(weights)]

    return get_weight


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(f"[^{WHITESPACE}]+")).cast("long")


@dataclass(frozen=True)
class Mixture:
    """Resample documents (doc_id, text, source) to a target word count per source.

    A budget of ``scale`` times the corpus word count is split across sources by ``weights``. Each
    source is capped at ``max_repeats`` times its own word count, and the excess is redistributed
    to the others. A source with no words or no positive weight has target 0 and is not sampled.

    A null source is treated as a separate source, and null or empty text has size 0. Every row is
    a document, even if its id is null or duplicated. Ties in size are broken by a seeded hash of
    id and text, so the result is deterministic for a given ``seed`` regardless of partitioning.
    Empty input yields empty output, and columns that a method does not mention pass through.
    """

    weights: Weights
    scale: float = 1.0
    max_repeats: float = 4.0
    seed: int = 1

    def with_copies(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``size``, ``copies`` and the per-source ``source_size`` and ``target``."""
        df, sample_col = self._drawn(documents)
        fields = df.schema[sample_col].dataType.names
        return df.withColumns(
            {field: F.col(sample_col)[field] for field in fields}
        ).drop(sample_col)

    def mix(self, documents: DataFrame) -> DataFrame:
        """Return one row per sampled copy, with a zero-based index in the ``copy`` column."""
        df, sample_col = self._drawn(documents)
        copies = F.col(sample_col).copies
        copy_indices = F.when(copies > 0, F.sequence(F.lit(0), copies - 1))
        return df.withColumn("copy", F.explode(copy_indices)).drop(sample_col)

    def _drawn(self, documents: DataFrame) -> tuple[DataFrame, str]:
        """Return the documents with a temporary column of sampling results, and its name."""
        hash_col, block_col, plan_col, sample_col = (
            make_temp_column_name(documents, stem)
            for stem in ("lot", "block", "plan", "draw")
        )
        # Buckets are hash ranges, so their count can suit the cluster without affecting positions.
        num_buckets = int(
            documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        bucket = F.floor(F.col(hash_col) * (num_buckets / 2**64)).alias("bucket")
        keyed = documents.withColumn(
            hash_col, F.xxhash64(F.lit(self.seed), "doc_id", "text")
        )
        keyed = keyed.withColumn(
            block_col, F.struct("source", word_count().alias("size"), bucket)
        )
        blocks = stored(
            keyed.groupBy(block_col).count().select(f"{block_col}.*", "count")
        )
        plans = self._block_plans(blocks).toDF(block_col, plan_col)
        joined = align_join_key_type(keyed, block_col, plans).join(plans, block_col)

        plan = F.col(plan_col)
        row_index = (
            F.row_number().over(
                Window.partitionBy(block_col).orderBy(hash_col, "doc_id")
            )
            - 1
        )
        # The sampling rate is constant within a source, so its prefix sum reduces to a product.
        start = (plan.earlier + row_index).cast(
            _POSITION_TYPE
        ) * plan.rate + plan.offset
        sample = F.struct(
            F.col(block_col)["size"].alias("size"),
            plan.source_size.alias("source_size"),
            plan.target.alias("target"),
            (F.floor(start + plan.rate) - F.floor(start)).cast("int").alias("copies"),
        )
        return (
            joined.withColumn(sample_col, sample).drop(hash_col, block_col, plan_col),
            sample_col,
        )

    def _block_plans(self, blocks: DataFrame) -> DataFrame:
        """Return each block's sampling parameters and starting position within its source."""
        source_key = F.struct("source")
        size_key = F.struct("source", "size")
        sizes = blocks.groupBy("source", "size").agg(F.sum("count").alias("count"))
        size_offset = exclusive_prefix_sum(
            "count", Window.partitionBy("source").orderBy("size")
        )
        sizes = sizes.select(
            source_key.alias("by_source"),
            size_key.alias("by_size"),
            size_offset.alias("smaller"),
        )
        source_plans = broadcast_if_small(stored(self._source_plans(blocks)))
        joined = blocks.withColumn("by_size", size_key).join(
            sizes.join(source_plans, "by_source"), "by_size"
        )
        bucket_offset = exclusive_prefix_sum(
            "count", Window.partitionBy("by_size").orderBy("bucket")
        )
        block_offset = (F.col("smaller") + bucket_offset).alias("earlier")
        return joined.select(
            F.struct("source", "size", "bucket"),
            F.struct("source_size", "target", "rate", "offset", block_offset),
        )

    def _source_plans(self, blocks: DataFrame) -> DataFrame:
        """Allocate the word budget by weighted water-filling, capping each source at its capacity.

        Sources saturate in order of capacity per weight. Each source gives a candidate level (words
        per weight) by assuming that exactly those before it are saturated. No candidate exceeds the
        true level, and that of the first unsaturated source is exact.
        """
        total_words = F.sum(F.col("size") * F.col("count"))
        sources = (
            blocks.groupBy("source")
            .agg(total_words.alias("source_size"))
            .withColumn("weight", F.greatest(self.weights(F.col("source")), F.lit(0.0)))
            .withColumn("capacity", F.col("source_size") * float(self.max_repeats))
        )
        window = Window.orderBy(
            F.try_divide("capacity", "weight").asc_nulls_last(), "source"
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        budget = F.sum("source_size").over(full_window) * float(self.scale)
        remaining_weight = F.sum("weight").over(
            window.rowsBetween(0, Window.unboundedFollowing)
        )
        candidate_level = F.try_divide(
            budget - exclusive_prefix_sum("capacity", window), remaining_weight
        )
        level = F.coalesce(F.max("supposed").over(full_window), F.lit(0.0))
        allocations = sources.withColumn("supposed", candidate_level).withColumn(
            "target", F.least("capacity", level * F.col("weight"))
        )
        offset = F.pmod(F.xxhash64(F.lit(self.seed), "source"), F.lit(10**9)) / 10**9
        return allocations.select(
            F.struct("source").alias("by_source"),
            "source_size",
            "target",
            F.coalesce(F.try_divide("target", "source_size"), F.lit(0))
            .cast(_RATE_TYPE)
            .alias("rate"),
            offset.cast(_RATE_TYPE).alias("offset"),
        )
