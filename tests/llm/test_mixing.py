"""Tests for per-source mixture targets and systematic sampling."""

import math
import random
from collections import Counter, defaultdict

import pytest

from advertide.llm.mixing import Mixture, round_robin_weights, named_weights
from advertide.llm.queries import MIXTURE, source_mix
from advertide.session import session_settings
from tests.comparison import get_query_plan
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def make_sized_documents(spark, sizes_by_source: dict):
    rows = [
        ("w " * size, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return table(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], DOCUMENT_SCHEMA
    )


def assert_near_targets(sampled: list) -> None:
    by_source = defaultdict(list)
    for row in sampled:
        by_source[row.source].append(row)
    for rows in by_source.values():
        size, target = rows[0].source_size, rows[0].target
        assert size == sum(row.size for row in rows)
        assert {row.copies for row in rows} <= {
            math.floor(target / size),
            math.ceil(target / size),
        }
        assert abs(sum(row.copies for row in rows) - len(rows) * target / size) < 1
        assert abs(sum(row.size * row.copies for row in rows) - target) < max(
            r.size for r in rows
        )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Sorted by code point, nulls last, the sources split 1,500 words with weights 5, 2, 1, 5 and 2.
    docs_df = make_sized_documents(
        spark, {"B": [50], "a": [150], "z": [400], "é": [0], None: [400]}
    )
    targets = {row.source: row.target for row in MIXTURE.with_copies(docs_df).collect()}
    assert targets == pytest.approx(
        {"B": 100, "a": 300, "z": 1100 / 3, "é": 0, None: 2200 / 3}
    )


@pytest.mark.parametrize(("scale", "expected"), [(1, [20, 10, 0]), (9, [20, 20, 0])])
def test_named_weights_and_infeasible_budget(spark, scale, expected):
    mixture = Mixture(named_weights({"a": 9, None: 1}), scale=scale, max_repeats=2)
    sampled_df = mixture.with_copies(
        make_sized_documents(spark, {"a": [10], None: [10], "unnamed": [10]})
    )
    assert [row.target for row in sampled_df.orderBy("doc_id").collect()] == expected


def test_same_seed_gives_same_mix_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sizes = {
        "hot": [7] * 2000,
        "b": [rng.randint(1, 99) for _ in range(400)],
        "c": [1, 9000],
    }
    docs_df = make_sized_documents(spark, sizes)
    mixture = Mixture(round_robin_weights((3, 1, 4)))
    sampled = sorted(mixture.with_copies(docs_df).collect())
    assert_near_targets(sampled)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        mixed = mixture.mix(docs_df.repartition(5)).collect()
    copies = [(row.doc_id, copy) for row in sampled for copy in range(row.copies)]
    assert sorted((row.doc_id, row.copy) for row in mixed) == copies
    assert (
        sorted(Mixture(mixture.weights, seed=2).with_copies(docs_df).collect())
        != sampled
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " \t\n", "a"),
        (3, "a b\x0bc", "a"),
        (4, "w " * 300_000, None),
    ]
    rows += [(None, "x y z", "a")] * 2
    docs_df = with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))
    mixture = Mixture(round_robin_weights((1,)), scale=2, max_repeats=2)
    sampled = mixture.with_copies(docs_df).collect()
    mixed = mixture.mix(docs_df).collect()
    assert sorted(row.size for row in sampled) == [0, 0, 2, 3, 3, 300_000]
    assert Counter(tuple(row)[:3] for row in mixed) == Counter(rows * 2)
    assert_conflicting_columns_preserved(sampled + mixed)
    assert mixture.mix(docs_df.limit(0)).isEmpty()


def test_sample_corpus_meets_targets_without_python_udfs(spark, sample_dir):
    report_df = source_mix(spark, sample_dir)
    assert not any(
        keyword in get_query_plan(report_df)
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )
    sampled = report_df.collect()
    assert_near_targets(sampled)
    targets = {row.source: row.target for row in sampled}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row.size for row in sampled)
    )
    assert all(row.taken <= 2 * row.size for row in sampled)
