"""Tests for passages missed by a seed's first candidate. All texts and edits are synthetic."""

import random

import pyarrow as pa

from advertide.llm.frames import stored
from advertide.llm.holders import _MatchSearchWorker
from advertide.llm.passages import Matcher, find_passages
from advertide.llm.screening import CandidateFilter
from tests.llm.corpus import make_arrow_table, documents, words
from tests.llm.test_passages import PASSAGE, embed_passage


def test_finds_short_and_edited_copies_despite_earlier_fragments(spark):
    texts, expected = [], []
    for length in range(50, 61):
        for edit_positions in ([], [15, 35]):
            passage, seed = (
                words(length, f"hidden {length} {edit_positions}"),
                len(texts) + 1,
            )
            copy = [
                "x" if i in edit_positions else word for i, word in enumerate(passage)
            ]
            parts = passage[:30], passage[10:40], passage[-30:], passage, copy
            texts += [embed_passage(part, seed + i) for i, part in enumerate(parts)]
            span = (201, 201 + length)
            identity = (length - len(edit_positions)) / length
            expected.append((len(texts) - 1, len(texts) - 2, *span, *span, identity))
    matches = find_passages(documents(spark, enumerate(texts))).collect()
    assert sorted(map(tuple, matches)) == expected


def test_finds_source_among_candidates_across_shards_and_tiles(spark, monkeypatch):
    sizes = {"_LOT_BYTES": 20_000, "_WAVE_BYTES": 500_000, "_TILE": 8, "_AT_ONCE": 4}
    for name, size in sizes.items():
        monkeypatch.setattr(f"advertide.llm.holders.{name}", size)
    copy = ["x" if i in (15, 35) else word for i, word in enumerate(PASSAGE[:55])]
    parts = [PASSAGE[:32], PASSAGE[23:55]] * 15 + [PASSAGE[:55], copy]
    rows = [(i or None, embed_passage(part, i + 1)) for i, part in enumerate(parts)]
    matches = find_passages(documents(spark, rows)).collect()
    assert list(map(tuple, matches)) == [(31, 30, 201, 256, 201, 256, 53 / 55)]


def test_finds_source_in_earlier_shard_range(spark, monkeypatch):
    monkeypatch.setattr("advertide.llm.holders._LOT_BYTES", 5_000)
    monkeypatch.setattr("advertide.llm.holders._LOTS_PER_RANGE", 2)
    copy = ["x" if i in (15, 35) else word for i, word in enumerate(PASSAGE[:55])]
    parts = [PASSAGE[:32], PASSAGE[23:55], PASSAGE[:55], *[[]] * 12, copy]
    rows = [(i - 8, embed_passage(part, i + 1)) for i, part in enumerate(parts)]
    matches = find_passages(documents(spark, rows[::-1] * 2)).collect()
    assert list(map(tuple, matches)) == [(7, -6, 201, 256, 201, 256, 53 / 55)]


def test_prunes_seeds_uncovered_only_in_their_first_document(spark):
    worker = _MatchSearchWorker(Matcher(), lots=1)
    data = " ".join(PASSAGE).encode()
    schema = """lot long, document struct<doc_id: long, text_hash: long>, data binary,
        ranges array<struct<start: int, stop: int>>"""

    def is_any_seed_requested(*ranges) -> bool:
        shards = (
            make_arrow_table([(i, (i, 0), data, covered)], schema)
            for i, covered in enumerate(ranges)
        )
        return any(
            worker.wanted(pa.concat_tables(map(worker.entries, shards)))[
                "packed"
            ].to_pylist()
        )

    assert not is_any_seed_requested([], [(0, 120)])
    assert is_any_seed_requested([(0, 120)], []) and is_any_seed_requested(
        [], [(0, 60)]
    )


def test_compares_near_duplicates_only_to_candidates_with_similar_context(
    spark, monkeypatch
):
    worker = _MatchSearchWorker(Matcher(), lots=1)
    sizes = []
    original_allows = CandidateFilter._allows

    def allows_spy(candidate_filter, costs, *limits):
        sizes.append(len(costs))
        return original_allows(candidate_filter, costs, *limits)

    monkeypatch.setattr(CandidateFilter, "_allows", allows_spy)
    schema = """number long, document struct<doc_id: long, text_hash: long>, data binary,
        ranges array<struct<start: int, stop: int>>,
        stretches array<struct<word: long, count: long>>"""
    texts = (
        " ".join([*PASSAGE[:10], f"own{i}", *PASSAGE[11:]]) for i in [*range(300), 150]
    )
    rows = [
        (i, (i, 0), text.encode(), [(0, 10)], [(0, 1)]) for i, text in enumerate(texts)
    ]
    tile = pa.Table.from_batches(
        worker.contexts(make_arrow_table(rows, schema).to_batches())
    )
    all_true = pa.repeat(True, len(tile))
    [match] = worker.matches(
        tile.append_column("asks", all_true).append_column("holds", all_true)
    ).to_pylist()
    assert (match["document"]["doc_id"], match["source"]["doc_id"]) == (300, 150)
    assert (match["start"], match["stop"]) == (0, 120)
    assert sum(sizes) < 5 * len(rows)


def get_candidate_text_ids(
    texts: list[list[str]], ranges: list[list[tuple[int, int]]]
) -> set[int]:
    """Return the IDs of texts that still have a candidate position after sketch comparison."""
    schema = """lot long, document struct<doc_id: long, text_hash: long>, data binary,
        ranges array<struct<start: int, stop: int>>"""
    rows = [
        (0, (i, 0), " ".join(text).encode(), ranges[i]) for i, text in enumerate(texts)
    ]
    worker = _MatchSearchWorker(Matcher(), lots=1)
    shard = make_arrow_table(rows, schema)
    tile = worker.sketches(shard, worker.wanted(worker.entries(shard)))
    tile = tile.append_column("asks", pa.array(tile["open"].to_numpy() > 0))
    candidates = worker.promising(
        tile.append_column("holds", pa.repeat(True, len(tile)))
    )
    return set(candidates["number"].to_pylist())


def test_keeps_only_first_exact_duplicate_as_candidate_source(spark):
    assert get_candidate_text_ids([PASSAGE] * 302, [[], *[[(0, 120)]] * 300, []]) == {
        0,
        301,
    }


def test_near_duplicates_are_candidates_only_if_they_share_an_uncovered_word(spark):
    texts = [[*PASSAGE, f"own{i}"] for i in [*range(300), 150]]
    ranges = [[], *[[(0, 120)]] * 300]
    assert get_candidate_text_ids(texts, ranges) == {150, 300}
    quotation = embed_passage(PASSAGE[-12:], 1).split()
    assert get_candidate_text_ids([*texts, quotation], [*ranges, []]) == {150, 300}


def test_finds_suffix_shared_by_two_of_many_copies(spark):
    suffixes = [words(3, f"ending {i}") for i in [*range(60), 30]]
    texts = [" ".join([*PASSAGE, "".join(suffix), *suffix]) for suffix in suffixes]
    matches = (
        find_passages(documents(spark, enumerate(texts))).filter("stop = 124").collect()
    )
    assert [row[:2] for row in matches] == [(60, 30)]


def test_common_phrases_and_repeated_words_do_not_inflate_context_size(
    spark, monkeypatch
):
    context_sizes = []

    def stored_spy(df):
        if "context" in df.columns:
            context_sizes.append(df.selectExpr("sum(length(context))").first()[0] or 0)
        return stored(df)

    monkeypatch.setattr("advertide.llm.holders.stored", stored_spy)
    parts = [PASSAGE[:10], ["again"] * 30] * 40
    texts = [embed_passage(part, seed) for seed, part in enumerate(parts, 1)]
    assert find_passages(documents(spark, enumerate(texts))).isEmpty()
    assert 0 < max(context_sizes) < sum(map(len, texts))


def test_finds_passages_with_20_percent_of_words_changed(spark):
    texts = []
    for pair_id in range(100):
        passage = words(60, f"loose {pair_id}")
        # Half of the copies have only one run of five unchanged words.
        edit_positions = [*range(4, 30, 5), *range(35, 56, 5), 57]
        if pair_id % 2:
            edit_positions = random.Random(pair_id).sample(range(2, 58), 12)
        copy = ["x" if i in edit_positions else word for i, word in enumerate(passage)]
        texts += [
            embed_passage(passage, 2 * pair_id + 1),
            embed_passage(copy, 2 * pair_id + 2),
        ]
    matches = find_passages(documents(spark, enumerate(texts))).collect()
    assert sorted(row[:2] for row in matches) == [(i + 1, i) for i in range(0, 200, 2)]
