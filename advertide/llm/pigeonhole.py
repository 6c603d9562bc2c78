"""Link all 64-bit fingerprints within a Hamming distance, using the general pigeonhole principle.

Split the bits into m partitions and assign them thresholds of at least -1 that sum to
``max_distance - m + 1``. For any such allocation, two fingerprints within ``max_distance`` are
within the threshold in at least one partition. Each fingerprint therefore gets the allocation that
minimises its candidates: -1 skips a partition in which it has many neighbours (Qin et al.,
"GPH: similarity search in Hamming space", 2018).
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertide.llm.frames import stored
from advertide.operators.kernels import local_roots
from advertide.operators.sizing import broadcast_if_small

FINGERPRINT_BITS = 64
TILE_SIDE = 2048

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 100
_HISTOGRAM_BITS = 16
_PAIR_BATCH_SIZE = 2**18
_EDGE_COLUMNS = ["source", "target"]

BitPositions = tuple[int, ...]


def _build_bitmask(bits: Iterable[int]) -> np.int64:
    return np.uint64(sum(1 << bit for bit in bits)).view(np.int64)


def _extract_bits(fingerprints: np.ndarray, bits: BitPositions) -> np.ndarray:
    return sum(((fingerprints >> bit) & 1) << shift for shift, bit in enumerate(bits))


def _hamming_ball_size(width: int, radius: int) -> float:
    return float(sum(math.comb(width, distance) for distance in range(radius + 1)))


def _split_bit_positions(bits: BitPositions) -> list[BitPositions]:
    return [bits[i : i + _HISTOGRAM_BITS] for i in range(0, len(bits), _HISTOGRAM_BITS)]


def choose_partition_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the lowest-cost number of bit partitions. Larger inputs favour fewer, wider ones."""

    def estimate_cost(num_partitions: int) -> float:
        width = FINGERPRINT_BITS // num_partitions
        radii = ((max_distance - i) // num_partitions for i in range(num_partitions))
        probes = sum(_hamming_ball_size(width, radius) for radius in radii)
        return (
            num_partitions + probes
        ) * _PROBE_COST + probes * num_fingerprints / 2**width

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_correlated_bits(
    correlation: np.ndarray, num_partitions: int
) -> list[BitPositions]:
    """Greedily group the most correlated remaining bits into partitions of near-equal width.

    This concentrates data skew in a few partitions, which threshold allocation can then avoid.
    Constant bits are treated as fully correlated with each other.
    """
    is_constant = np.isnan(correlation).sum(axis=1) >= FINGERPRINT_BITS - 1
    strength = np.maximum(
        np.abs(np.nan_to_num(correlation)), np.outer(is_constant, is_constant)
    )
    remaining_bits = list(range(FINGERPRINT_BITS))
    groups = []
    for remaining_groups in range(num_partitions, 0, -1):
        group: list[int] = []
        for _ in range(len(remaining_bits) // remaining_groups):
            scores = strength[np.ix_(remaining_bits, group or remaining_bits)].sum(
                axis=1
            )
            group.append(remaining_bits.pop(int(scores.argmax())))
        groups.append(tuple(group))
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Find the minimum-cost thresholds for a batch of fingerprints by dynamic programming.

    ``costs[partition][level, fingerprint]`` is the cost of the threshold ``level - 1``. The levels
    chosen for a fingerprint sum to the maximum level. Returns thresholds indexed by partition.
    """
    num_levels, num_fingerprints = costs[0].shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[total::-1] + cost[: total + 1] for total in range(num_levels)
        ]
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])

    chosen_levels = []
    remaining = np.full(num_fingerprints, num_levels - 1)
    for backpointer in reversed(backpointers):
        chosen_levels.append(backpointer[remaining, np.arange(num_fingerprints)])
        remaining = remaining - chosen_levels[-1]
    return np.array([remaining, *reversed(chosen_levels)]) - 1


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions, with a histogram per bit slice for estimating candidate counts.

    ``shares[slice][distance, value]`` is the fraction of all fingerprints at exactly that Hamming
    distance from the value within the slice. Histogram size is independent of corpus size.
    """

    partitions: list[BitPositions]
    shares: dict[BitPositions, np.ndarray]
    fingerprints: int
    max_distance: int

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        return allocate_thresholds(
            [self._costs(fingerprints, bits) for bits in self.partitions]
        )

    def _costs(self, fingerprints: np.ndarray, bits: BitPositions) -> np.ndarray:
        radii = range(self.max_distance + 1)
        pmf, *other_pmfs = (
            self.shares[bit_slice][:, _extract_bits(fingerprints, bit_slice)]
            for bit_slice in _split_bit_positions(bits)
        )
        for other_pmf in other_pmfs:
            pmf = np.array(
                [(pmf[r::-1] * other_pmf[: r + 1]).sum(axis=0) for r in radii]
            )
        probes = np.array([[_hamming_ball_size(len(bits), radius)] for radius in radii])
        costs = self.fingerprints * pmf.cumsum(axis=0) + _PROBE_COST * probes
        return np.vstack([np.zeros(len(fingerprints)), costs])

    def entries(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each fingerprint, yield an index entry per partition and a probe per target bucket."""
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            for partition_id, thresholds in enumerate(self.thresholds(fingerprints)):
                yield self._sent(partition_id, fingerprints, 0, is_probe=False)
                for radius in range(thresholds.max(initial=-1) + 1):
                    yield self._sent(
                        partition_id, fingerprints[thresholds >= radius], radius, True
                    )

    def _sent(
        self, partition_id: int, fingerprints: np.ndarray, radius: int, is_probe: bool
    ) -> pa.RecordBatch:
        bits = self.partitions[partition_id]
        flip_masks = np.array(
            [_build_bitmask(flipped) for flipped in combinations(bits, radius)],
            np.int64,
        )
        keys = ((fingerprints & _build_bitmask(bits))[:, None] ^ flip_masks).ravel()
        return pa.record_batch(
            {
                "partition": np.full(len(keys), partition_id, np.int32),
                "key": keys,
                "fingerprint": fingerprints.repeat(len(flip_masks)),
                "is_probe": np.full(len(keys), is_probe),
            }
        )


def plan_probes(
    fingerprints: DataFrame,
    num_fingerprints: int,
    max_distance: int,
    num_partitions: int | None = None,
) -> ProbePlan:
    """Build bit partitions and histograms from all ``num_fingerprints`` distinct fingerprints."""
    bits = F.array(
        *(F.getbit("fingerprint", F.lit(bit)) for bit in range(FINGERPRINT_BITS))
    )
    vectors = fingerprints.select(array_to_vector(bits).alias("bits"))
    correlation = Correlation.corr(vectors, "bits").first()[0].toArray()
    groups = group_correlated_bits(
        correlation,
        num_partitions or choose_partition_count(num_fingerprints, max_distance),
    )

    slices = [
        bit_slice for group in groups for bit_slice in _split_bit_positions(group)
    ]
    masked = F.array(
        *(
            F.col("fingerprint").bitwiseAND(int(_build_bitmask(bit_slice)))
            for bit_slice in slices
        )
    )
    value_counts = (
        fingerprints.select(F.posexplode(masked))
        .groupBy("pos", "col")
        .count()
        .toArrow()
    )
    slice_ids, values, counts = (column.to_numpy() for column in value_counts.columns)

    histograms = {}
    for i, bit_slice in enumerate(slices):
        histogram = np.zeros((max_distance + 1, 2 ** len(bit_slice)), np.float32)
        histogram[0, _extract_bits(values[slice_ids == i], bit_slice)] = (
            counts[slice_ids == i] / num_fingerprints
        )
        for shift in range(len(bit_slice)):
            histogram[1:] += histogram[
                :-1, np.arange(histogram.shape[1]) ^ (1 << shift)
            ]
        histograms[bit_slice] = histogram
    return ProbePlan(groups, histograms, num_fingerprints, max_distance)


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    num_partitions: int | None = None,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return edges (source, target) with the same connectivity as all pairs within ``max_distance``.

    ``fingerprints`` must be materialised and hold distinct ``fingerprint`` values. Tasks reduce
    their verified pairs to spanning trees, so a dense cluster's edge count is linear in its size.
    Neither ``num_partitions`` nor ``tile_side`` affects the connected components.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    spark = fingerprints.sparkSession
    num_fingerprints = fingerprints.count()
    if num_fingerprints < 2:
        return (
            fingerprints.select("fingerprint", "fingerprint")
            .toDF(*_EDGE_COLUMNS)
            .limit(0)
        )

    plan = plan_probes(fingerprints, num_fingerprints, max_distance, num_partitions)
    broadcast_plan = spark.sparkContext.broadcast(vars(plan))
    entries = fingerprints.select("fingerprint").mapInArrow(
        lambda batches: ProbePlan(**broadcast_plan.value).entries(batches),
        "partition int, key long, fingerprint long, is_probe boolean",
    )
    verify = partial(_verify_candidate_pairs, max_distance=max_distance)
    return _build_tiles(entries, tile_side).mapInArrow(
        verify, "source long, target long"
    )


def _build_tiles(entries: DataFrame, tile_side: int) -> DataFrame:
    """Collect each bucket's probes and members, splitting skewed buckets into a grid of tiles."""
    is_probe = F.col("is_probe")
    bucket_keys = ["partition", "key"]
    grid_sizes = entries.groupBy(bucket_keys).agg(
        F.ceil(F.count_if(is_probe) / tile_side).alias("rows"),
        F.ceil(F.count_if(~is_probe) / tile_side).alias("columns"),
    )
    skewed_buckets = broadcast_if_small(
        stored(grid_sizes.filter("rows > 1 OR columns > 1"))
    )

    def explode_tile_indices(size_col: str, is_salted: Column) -> Column:
        salt = F.array(F.pmod(F.xxhash64("fingerprint"), size_col))
        return F.explode(
            F.when(is_salted, salt).otherwise(F.sequence(F.lit(0), F.col(size_col) - 1))
        )

    return (
        entries.join(skewed_buckets, bucket_keys, "left")
        .fillna(1, ["rows", "columns"])
        .filter("rows > 0 AND columns > 0")
        .withColumn("row", explode_tile_indices("rows", is_probe))
        .withColumn("column", explode_tile_indices("columns", ~is_probe))
        .groupBy(*bucket_keys, "row", "column")
        .agg(
            F.collect_list(F.when(is_probe, F.col("fingerprint"))).alias("probes"),
            F.collect_list(F.when(~is_probe, F.col("fingerprint"))).alias("members"),
        )
        .filter(F.array_max("probes") > F.array_min("members"))
        .select("probes", "members")
    )


def _verify_candidate_pairs(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges for the candidate pairs within ``max_distance``.

    Each pair is found in both directions, so only the one with the larger probe is kept.
    """
    edge_buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        for probes, members in _iter_candidate_pairs(batch["probes"], batch["members"]):
            distances = np.bitwise_count((probes ^ members).view(np.uint64))
            is_match = (distances <= max_distance) & (probes > members)
            edge_buffer = np.hstack(
                [edge_buffer, [probes[is_match], members[is_match]]]
            )
            if edge_buffer.shape[1] > _PAIR_BATCH_SIZE:
                edge_buffer = _build_spanning_forest(edge_buffer)
                if edge_buffer.shape[1] > _PAIR_BATCH_SIZE // 2:
                    yield pa.record_batch(list(edge_buffer), _EDGE_COLUMNS)
                    edge_buffer = edge_buffer[:, :0]
    if edge_buffer.size:
        yield pa.record_batch(list(_build_spanning_forest(edge_buffer)), _EDGE_COLUMNS)


def _build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    ranked_edges = pa.record_batch(
        [*edges, *edges], [*_EDGE_COLUMNS, *(f"{name}_rank" for name in _EDGE_COLUMNS)]
    )
    nodes, roots = (
        column.to_numpy() for column in next(local_roots([ranked_edges])).columns
    )
    return np.array([nodes[nodes != roots], roots[nodes != roots]])


def _iter_candidate_pairs(
    probes: pa.ListArray, members: pa.ListArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the Cartesian product of each tile's probes and members in bounded batches."""
    tile_sizes = members.value_lengths().to_numpy().astype(np.int64)
    tile_ids = probes.value_parent_indices().to_numpy()
    pair_counts = tile_sizes[tile_ids]
    offsets = (tile_sizes.cumsum() - tile_sizes)[tile_ids]
    probes = probes.flatten().to_numpy()
    members = members.flatten().to_numpy()

    split_points = np.flatnonzero(np.diff(pair_counts.cumsum() // _PAIR_BATCH_SIZE)) + 1
    for probe_idx in np.split(np.arange(len(probes)), split_points):
        counts = pair_counts[probe_idx]
        member_idx = np.arange(counts.sum()) + (
            offsets[probe_idx] - counts.cumsum() + counts
        ).repeat(counts)
        yield probes[probe_idx].repeat(counts), members[member_idx]
