"""Test broadcast and join-based benchmark decontamination against a brute-force reference."""

import random
import re
import zlib

import pytest

from advertide.llm.decontamination import BROADCAST_TEXT_BYTES, Benchmark, WindowSet
from advertide.llm.queries import benchmark_contamination
from tests.comparison import get_query_plan
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    positions_to_ranges,
    table,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"

parametrize_join_strategy = pytest.mark.parametrize(
    "limit", [BROADCAST_TEXT_BYTES, 0], ids=["broadcast", "join"]
)


def tokenise(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_contamination_brute_force(
    text: str | None, items: list, window_words: int
) -> tuple:
    words = tokenise(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = tokenise(item)
        width = min(window_words, len(item))
        windows = [item[i : i + width] for i in range(len(item) - width + 1) if item]
        for i in range(len(words)):
            if words[i : i + width] in windows:
                hit_positions.update(range(i, i + width))
                item_ids.add(item_id)
    return (
        len(words),
        positions_to_ranges(hit_positions),
        sorted(str(item_id) for item_id in item_ids - {None}),
    )


@parametrize_join_strategy
def test_hits_match_brute_force_on_edge_case_rows(spark, limit):
    rng = random.Random(1)

    def make_text(count: int) -> str:
        tokens = rng.choices(["a", "A", "b", "é", "É", "1", "x y"], k=count)
        return "".join(
            word + rng.choice([" ", "_", ", ", "\n", "\0"]) for word in tokens
        )

    items = [(item_id, make_text(rng.randint(2, 9))) for item_id in range(5, 25)]
    items += [
        items[0],
        (5, make_text(6)),
        (None, "b b b"),
        (1, None),
        (2, "..."),
        (3, "the very end"),
    ]
    rows = [(doc_id, make_text(rng.randint(0, 40))) for doc_id in range(60)]
    rows += [
        rows[1],
        (1, make_text(30)),
        (None, make_text(30)),
        (70, None),
        (71, ""),
        (72, "b b b"),
    ]
    rows += [(73, f"{prose(20_000, 1)} The very END")]

    benchmark = Benchmark(
        with_conflicting_columns(table(spark, items, ITEM_SCHEMA)), 4, limit
    )
    result = benchmark.with_hits(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        actual = row.n_words, list(map(tuple, row.hit_ranges)), row.item_ids
        assert actual == find_contamination_brute_force(row.text, items, 4)
    assert_conflicting_columns_preserved(result)


@parametrize_join_strategy
def test_removes_contaminated_spans_or_documents(spark, limit):
    benchmark = Benchmark(
        table(spark, [(1, "what is two plus two")], ITEM_SCHEMA), 3, limit
    )
    docs_df = documents(
        spark, [(1, "(Quiz) What is TWO, plus? Né."), (2, " two plus "), (3, None)]
    )
    assert sorted(benchmark.drop_documents(docs_df).collect()) == docs_df.collect()[1:]
    cleaned = sorted(benchmark.remove_spans(docs_df).collect())
    assert [row.text for row in cleaned] == ["(Quiz) Né.", " two plus ", None]


def test_hash_collision_does_not_cause_false_positive():
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo")
    windows = WindowSet.of([("1", b"a plumless day"), ("2", b"a buckeroo day")], 10)
    assert windows.hits(b"such a buckeroo day") == (4, [(1, 4)], ["2"])


@parametrize_join_strategy
def test_handles_long_text_repeating_prompt_shared_by_many_items(spark, limit):
    prompt = "Which one of the following answers is the right one? "
    items_df = table(
        spark,
        [(item_id, f"{prompt}{item_id}") for item_id in range(20_000)],
        ITEM_SCHEMA,
    )
    docs_df = documents(spark, [(1, prompt * 20_000)])
    (row,) = Benchmark(items_df, 10, limit).with_hits(docs_df).collect()
    assert list(map(tuple, row.hit_ranges)) == [(0, 200_000)]
    assert row.item_ids == sorted(map(str, range(20_000)))


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "a b")])
    items_df = table(spark, [(1, "a b")], ITEM_SCHEMA)
    assert (
        Benchmark(items_df.limit(0)).drop_documents(docs_df).collect()
        == docs_df.collect()
    )
    assert Benchmark(items_df).with_hits(docs_df.limit(0)).isEmpty()


def test_scans_corpus_once_without_shuffle(spark, sample_dir):
    plan = get_query_plan(benchmark_contamination(spark, sample_dir))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
