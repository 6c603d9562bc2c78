"""Tests for SimHash fingerprints, pigeonhole search and grouping, checked against brute force."""

import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from advertide.llm.pigeonhole import (
    allocate_thresholds,
    group_correlated_bits,
    find_near_duplicate_edges,
    choose_partition_count,
    plan_probes,
)
from advertide.llm.queries import simhash_groups
from advertide.llm.simhash import SimHash, fingerprint
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    table,
    with_conflicting_columns,
)


def reference_simhash(text: str) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    shingles = [
        b" ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, 1))
        if words
    ]
    bit_columns = zip(
        *(f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles)
    )
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in bit_columns), 2
    )


def find_pairs_within_distance(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_connected_components(
    nodes: list[int], edges: list
) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def make_clustered_fingerprints() -> list[int]:
    """Generate random walks of 1-5 bit flips per step, plus a large cluster sharing most bits."""
    rng, fingerprints = random.Random(1), set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(10):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            fingerprints.add(value)
    fingerprints.update(rng.getrandbits(20) << 44 | 0xABCDE for _ in range(500))
    return [value - 2**63 for value in fingerprints]


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "one\tTWO",
        "a b c d",
        "É é x \x1c y\x0bz",
        "a a a a b",
        "w x " * 40_000,
    ],
    ids=range(8),
)
def test_fingerprint_bits_are_set_by_strict_majority(text):
    assert fingerprint(text.encode(), 3) % 2**64 == reference_simhash(text)


def test_thresholds_minimise_cost_under_sum_constraint():
    costs = np.random.default_rng(1).random((3, 5, 50)).cumsum(axis=1)
    for i, thresholds in enumerate(allocate_thresholds(list(costs)).T):
        feasible = (
            levels for levels in product(range(5), repeat=3) if sum(levels) == 4
        )
        optimal = min(feasible, key=lambda levels: costs[range(3), levels, i].sum())
        assert tuple(thresholds + 1) == optimal


def test_correlated_bits_share_a_partition():
    group_ids = np.arange(64) % 4
    groups = group_correlated_bits(
        np.where(group_ids[:, None] == group_ids, -0.8, 0.1), 4
    )
    assert sorted(map(sorted, groups)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]


def test_larger_corpora_get_wider_partitions():
    assert [
        choose_partition_count(size, 3) for size in (10**5, 10**8, 10**11)
    ] == [4, 3, 2]


def test_probe_plan_skips_partition_of_constant_bits(spark):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(48) for _ in range(5000)]
    plan = plan_probes(
        table(spark, zip(fingerprints), "fingerprint long"), len(fingerprints), 3
    )
    constant_partition = list(map(set, plan.partitions)).index(set(range(48, 64)))
    thresholds = plan.thresholds(np.array(fingerprints))
    assert (thresholds[constant_partition] == -1).all() and (
        thresholds.sum(axis=0) == 0
    ).all()


@pytest.mark.parametrize(
    ("distance", "partitions", "tile_side"),
    [(3, None, 2048), (3, 2, 7), (4, 3, 40), (0, None, 9)],
)
def test_connected_components_match_brute_force(spark, distance, partitions, tile_side):
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = table(spark, zip(fingerprints), "fingerprint long")
    edges = find_near_duplicate_edges(
        fingerprints_df, distance, partitions, tile_side
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_dense_cluster_is_connected_with_few_edges_per_node(spark):
    edges = find_near_duplicate_edges(
        spark.range(1024).toDF("fingerprint"), 3
    ).collect()
    assert (
        len(edges) <= 4 * 1024
        and len(reference_connected_components(range(1024), edges)[0]) == 1024
    )


def test_handles_edge_case_rows(spark):
    long_text = prose(80_000, 1)
    other_text = prose(99, 2)
    rows = [
        (9, None),
        (8, ""),
        (None, " "),
        (3, long_text + " x"),
        (4, long_text),
        (3, other_text),
    ]
    rows += [(None, "no id")] * 2 + [(6, "same row")] * 3
    docs_df = with_conflicting_columns(documents(spark, rows))
    docs_df = docs_df.withColumn(
        "tags", F.create_map(F.lit("row"), F.monotonically_increasing_id())
    )
    groups = [
        (row.doc_id, row.component_id) for row in SimHash().groups(docs_df).collect()
    ]
    expected = [(9, 8), (8, 8), (None, 8), (3, 3), (4, 3), (3, 3)]
    expected += [(None, None)] * 2 + [(6, 6)] * 3
    assert sorted(groups, key=str) == sorted(expected, key=str)

    deduplicated = SimHash().drop_duplicates(docs_df).collect()
    expected = [rows[1], rows[3], rows[5], rows[6], rows[8]]
    assert sorted((tuple(row)[:2] for row in deduplicated), key=str) == sorted(
        expected, key=str
    )
    assert list(deduplicated[0].asDict()) == docs_df.columns
    assert_conflicting_columns_preserved(deduplicated)
    assert SimHash().drop_duplicates(documents(spark, [])).isEmpty()


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    fingerprints = {row.doc_id: reference_simhash(row.text) for row in docs}
    min_doc_ids = {
        value: doc_id for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    components = reference_connected_components(
        list(min_doc_ids), find_pairs_within_distance(list(min_doc_ids), 3)
    )
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(min_doc_ids[member] for member in components[value]),
        )
        for doc_id, value in sorted(fingerprints.items())
    ]
    assert sorted(map(tuple, simhash_groups(spark, sample_dir).collect())) == expected
