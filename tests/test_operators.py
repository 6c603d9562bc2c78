"""Compare generic operators with brute-force results, using low limits to force partitioning."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from advertide.operators.components import connected_components
from advertide.operators.counters import keyword_counter
from advertide.operators.posts import deduplicate_locally
from advertide.operators.sequences import with_preceding_max, with_row_numbers
from advertide.operators.sizing import broadcast_if_small
from advertide.session import session_settings
from tests.builders import at, frame
from tests.comparison import assert_same_rows, get_query_plan, collect_sorted_rows

_rng = random.Random(7)
_shuffled_nodes = _rng.sample(range(-150, 150), 300)

GRAPHS = {
    "chain": list(zip(_shuffled_nodes, _shuffled_nodes[1:])),
    "hub": [(0, node) for node in range(300)] + [(2**63 - 1, -(2**63))],
    "sparse": [(_rng.randrange(400), _rng.randrange(400)) for _ in range(220)],
}


def reference_connected_components(edges):
    components = []
    for edge in edges:
        overlapping = [nodes for nodes in components if not nodes.isdisjoint(edge)]
        components = [nodes for nodes in components if nodes not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    return sorted(sorted(nodes) for nodes in components if len(nodes) > 1)


@pytest.fixture(scope="module")
def uneven_groups(spark):
    rng = random.Random(11)
    rows = [
        (rng.choice("aaaabc"), position, rng.choice([None, rng.randrange(1000)]))
        for position in rng.sample(range(-500, 500), 300)
    ]
    return frame(spark, "key string, position bigint, value int", rows)


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_match_brute_force(spark, shape, edges_per_task):
    edges = frame(spark, "source bigint, target bigint", GRAPHS[shape])
    members = defaultdict(list)
    for node, component in connected_components(edges, edges_per_task).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == reference_connected_components(
        GRAPHS[shape]
    )
    assert all(component in nodes for component, nodes in members.items())


def test_skips_contraction_when_edges_fit_in_one_task(spark, monkeypatch):
    monkeypatch.delattr("advertide.operators.components._contract")
    chain = frame(
        spark, "source bigint, target bigint", [(node, node + 1) for node in range(300)]
    )
    labels = dict(
        connected_components(chain.repartition(7), edges_per_task=300).collect()
    )
    assert sorted(labels) == list(range(301)) and len(set(labels.values())) == 1


@pytest.mark.parametrize("block", [1, 37, 10_000])
@pytest.mark.parametrize("keys", [["key"], []])
def test_preceding_max_matches_window_function(uneven_groups, keys, block):
    window = (
        Window.partitionBy(*keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        with_preceding_max(
            uneven_groups, "max", F.col("value"), keys, F.col("position"), block
        ),
        uneven_groups.withColumn("max", F.max("value").over(window)),
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_row_numbers_match_window_function(uneven_groups, keys):
    window = Window.partitionBy(*keys).orderBy("position")
    assert_same_rows(
        with_row_numbers(
            uneven_groups.repartitionByRange(7, "position"), "no", ["position"], keys
        ),
        uneven_groups.withColumn("no", F.row_number().over(window) - 1),
    )


@pytest.mark.parametrize("keep_empty, further", [(True, [("", 1)]), (False, [])])
def test_messages_without_keywords_are_counted_only_with_keep_empty(
    spark, keep_empty, further
):
    rows = [(at(), keywords) for keywords in ("hiring,java", "java", "", None)]
    scored = frame(spark, "event_time timestamp, keywords string", rows)
    counts = keyword_counter(scored, keep_empty=keep_empty).select("keyword", "count")
    assert collect_sorted_rows(counts) == [*further, ("hiring", 1), ("java", 2)]


def test_local_deduplication_keeps_one_row_per_post_per_batch(spark):
    posts = spark.range(0, 9000, numPartitions=3).select(
        F.least("id", F.lit(9)).alias("post_id")
    )
    assert sorted(row.post_id for row in deduplicate_locally(posts).collect()) == [
        *range(9),
        9,
        9,
        9,
    ]


def test_broadcasts_only_within_size_limit(spark, uneven_groups):
    def get_join_plan(limit):
        right_df = broadcast_if_small(uneven_groups, limit)
        return get_query_plan(
            spark.range(10).toDF("position").join(right_df, "position")
        )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in get_join_plan(limit=2**20)
        assert "BroadcastHashJoin" not in get_join_plan(limit=100)
