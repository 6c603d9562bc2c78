"""Tests for the hashtag graph, personalized PageRank and community detection."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from advertide.plans.hashtags.communities import detect_communities, hashtag_communities
from advertide.plans.hashtags.graph import build_tag_graph
from advertide.plans.hashtags.relevance import compute_personalized_pagerank
from tests.builders import frame, make_post
from tests.comparison import assert_same_rows, collect_sorted_rows, collect_sql_rows

TAG_COMMUNITIES = [
    {"python", "spark", "kafka", "sql"},
    {"nurse", "care", "clinic", "ward"},
    {"forklift", "depot", "freight", "stock"},
]


def make_tagged_posts(spark, tag_lists):
    return frame(
        spark, "posts", [make_post(i, tags=tags) for i, tags in enumerate(tag_lists)]
    )


def modularity(edges, community_by_tag):
    degrees = Counter(community_by_tag[tag] for edge in edges for tag in edge)
    internal_fraction = sum(
        community_by_tag[src] == community_by_tag[dst] for src, dst in edges
    ) / len(edges)
    return internal_fraction - sum(
        (degree / degrees.total()) ** 2 for degree in degrees.values()
    )


def sequential_louvain(edges):
    """Greedily reassign each node by modularity gain, then recurse on the aggregated graph."""
    adjacency = defaultdict(Counter)
    for src, dst in edges:
        adjacency[src][dst] += 1
        adjacency[dst][src] += 1
    assignments = {node: node for node in adjacency}
    community_degrees = {node: adjacency[node].total() for node in adjacency}
    for node in sorted(adjacency) * 10:
        degree, weights = adjacency[node].total(), Counter({assignments[node]: 0})
        community_degrees[assignments[node]] -= degree
        for neighbor in sorted(adjacency[node].keys() - {node}):
            weights[assignments[neighbor]] += adjacency[node][neighbor]
        gains = {
            c: weights[c] - community_degrees[c] * degree / (2 * len(edges))
            for c in weights
        }
        assignments[node] = max(gains, key=gains.get)
        community_degrees[assignments[node]] += degree
    if len(set(assignments.values())) == len(assignments):
        return assignments
    merged = sequential_louvain(
        [(assignments[src], assignments[dst]) for src, dst in edges]
    )
    return {node: merged[community] for node, community in assignments.items()}


def test_pagerank_with_hyperedges_and_shuffle_matches_pairwise_edges_and_broadcast(
    spark,
):
    rng = random.Random(3)
    tags = ["job", *(f"tag{i}" for i in range(150))]
    posts = make_tagged_posts(
        spark, [rng.sample(tags, size) for size in [2, 3, 5, 9, 70] * 6]
    )
    assert_same_rows(
        compute_personalized_pagerank(
            build_tag_graph(posts, max_tags_as_edges=3), steps=3, broadcast_bytes=0
        ),
        compute_personalized_pagerank(
            build_tag_graph(posts, max_tags_as_edges=100), steps=3
        ),
    )


def test_hyperedges_and_pairwise_edges_produce_same_communities(spark):
    rng = random.Random(4)
    tags = [f"tag{i}" for i in range(120)]
    starts_and_sizes = [
        (start, size) for start in (0, 35, 70) for size in [2, 3, 5, 9, 33] * 3
    ]
    tag_lists = [
        rng.sample(tags[start : start + 50], size) for start, size in starts_and_sizes
    ]
    posts = make_tagged_posts(
        spark, [*tag_lists, tag_lists[4], "wxyz", ["u", "v", *tags[:2]]]
    )
    hyperedge_result = detect_communities(
        build_tag_graph(posts, max_tags_as_edges=3)
    ).toArrow()
    assert_same_rows(
        hyperedge_result,
        detect_communities(build_tag_graph(posts, max_tags_as_edges=100)),
    )
    assert ("x", "w", 4, 3) in collect_sorted_rows(hyperedge_result)


def test_pagerank_teleports_uniformly_without_seed_tags(spark):
    ranked = compute_personalized_pagerank(
        build_tag_graph(make_tagged_posts(spark, ["ab", "cd", "e"])), steps=2
    )
    assert collect_sorted_rows(ranked) == [(tag, 1, 0.25) for tag in "abcd"]


def test_hub_tag_does_not_merge_communities(spark):
    triples = [
        triple
        for community in TAG_COMMUNITIES
        for triple in combinations(sorted(community), 3)
    ]
    all_tags = sorted(set().union(*TAG_COMMUNITIES))
    posts = make_tagged_posts(
        spark, [*triples * 3, *((*triple, "hiring") for triple in triples), all_tags]
    )

    members = defaultdict(set)
    for row in detect_communities(
        build_tag_graph(posts, max_tags_as_edges=8), broadcast_bytes=0
    ).collect():
        members[row.community].add(row.hashtag)
    detected = [tags - {"hiring"} for tags in members.values()]
    assert sorted(map(sorted, detected)) == sorted(map(sorted, TAG_COMMUNITIES))


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_modularity_is_comparable_to_sequential_louvain(spark, samples, size):
    sample_dir = f"{samples}/{size}"
    rows = hashtag_communities(spark, sample_dir).collect()
    community_by_tag = {row.hashtag: row.community for row in rows}
    tag_lists = collect_sql_rows(
        "SELECT hashtags FROM archive WHERE len(hashtags) > 1", sample_dir
    )
    edges = [edge for (tags,) in tag_lists for edge in combinations(tags, 2)]

    assert modularity(edges, community_by_tag) > 0.95 * modularity(
        edges, sequential_louvain(edges)
    )
    assert len(rows) == len({tag for edge in edges for tag in edge})
    assert Counter(community_by_tag.values()) == {
        row.community: row.community_tags for row in rows
    }
