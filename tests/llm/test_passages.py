"""Tests for fuzzy passage matching: seeding, chaining and alignment."""

from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from advertide.llm.chaining import (
    align_chain,
    find_collinear_chains,
    passes_bigram_filter,
)
from advertide.llm.frames import encode_documents
from advertide.llm.lots import TextShards, find_first_occurrences
from advertide.llm.mixing import word_count
from advertide.llm.partners import find_initial_chains
from advertide.llm.passages import Matcher, count_words, find_passages, remove_passages
from advertide.llm.queries import fuzzy_passage_removal
from advertide.llm.sliding import hash_windows, hash_words
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
    words,
)

PASSAGE = words(120, "passage")


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_word != right_word),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row[-1]


def embed_passage(passage: list[str], seed: int, before: int = 200) -> str:
    return " ".join(
        [*words(before, seed), f"<{seed}", *passage, f"{seed}>", *words(90, -seed)]
    )


@settings(deadline=None, derandomize=True)
@given(st.dictionaries(st.integers(0, 80), st.integers(0, 80), min_size=1))
def test_first_chain_is_optimal_and_each_match_is_assigned_once(positions):
    matches, reward = sorted(positions.items()), 25
    best_scores = []
    for copy_pos, source_pos in matches:
        predecessors = zip(best_scores, matches, strict=False)
        gains = (
            score - (copy_pos - y) - (source_pos - x)
            for score, (y, x) in predecessors
            if x < source_pos
        )
        best_scores.append(reward + max([0, *gains]))

    chains = [
        [matches[i] for i in chain] for chain in find_collinear_chains(matches, reward)
    ]
    assert reward * len(chains[0]) - (sum(chains[0][-1]) - sum(chains[0][0])) == max(
        best_scores
    )
    assert sorted(match for chain in chains for match in chain) == matches
    assert all(
        a[0] < b[0] and a[1] < b[1] for chain in chains for a, b in pairwise(chain)
    )


@settings(deadline=None, derandomize=True)
@given(
    st.dictionaries(st.integers(0, 119), st.sampled_from([[], ["x"], ["x", "y", "z"]]))
)
def test_alignment_never_underestimates_edit_distance(edits):
    copy, chain = [], []
    for i, word in enumerate(PASSAGE):
        if i % 7 == 0 and i not in edits:
            chain.append((len(copy), i))
        copy += edits.get(i, [word])
    for alignment in align_chain(copy, PASSAGE, chain, min_words=5, min_identity=0.8):
        source = PASSAGE[alignment.source_start : alignment.source_stop]
        assert (
            edit_distance(copy[alignment.start : alignment.stop], source)
            <= alignment.edits
        )
        assert alignment.identity >= 0.8


@settings(deadline=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(5, 54), st.sampled_from([[], ["x"], ["x", "y"]]), max_size=14
    )
)
def test_alignable_texts_pass_bigram_filter(edits):
    source = PASSAGE[:55]
    copy = [token for i, word in enumerate(source) for token in edits.get(i, [word])]
    for identity in (0.4, 0.8, 1.0):
        if align_chain(copy, source, [(0, 0)], 50, identity):
            assert passes_bigram_filter(copy, source, 50, identity)


def test_skips_alignment_for_spurious_seed_match(monkeypatch):
    borderline_copy = [
        "x" if i in range(6, 46, 4) else word for i, word in enumerate(PASSAGE[:50])
    ]
    texts = (" ".join(tokens).encode() for tokens in (borderline_copy, PASSAGE[:50]))
    assert Matcher().align([0], [0], *texts) == [(0, 50, 0, 50, 0.8)]
    monkeypatch.delattr("advertide.llm.passages.align_chain")
    texts = (embed_passage(PASSAGE[:9], i, before=69).encode() for i in (1, 2))
    assert Matcher().align([70], [70], *texts) == []


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_finds_first_occurrences_despite_nearly_equal_hashes(hashes):
    inverse = pow(int(hash_windows(np.ones(1), 1)[0]), -1, 2**64)
    keys = [hash_value * inverse % 2**64 for hash_value in hashes]
    assert find_first_occurrences(np.array(keys, np.uint64)).tolist() == list(
        map(keys.index, keys)
    )


def test_finds_initial_chains_in_single_pass(spark):
    parse_count = spark.sparkContext.accumulator(0)

    class CountingMatcher(Matcher):
        def parse(self, texts):
            parse_count.add(len(texts))
            return Matcher.parse(self, texts)

    rows = [(doc_id, embed_passage(PASSAGE, doc_id)) for doc_id in range(1, 13)]
    shards = TextShards(
        encode_documents(documents(spark, rows)), lot_bytes=8_000, lots_per_range=2
    )
    pairs_df = find_initial_chains(shards, CountingMatcher()).select(
        "document.doc_id", "source.doc_id"
    )
    assert sorted(map(tuple, pairs_df.collect())) == [
        (doc_id, 1) for doc_id in range(2, 13)
    ]
    assert parse_count.value == len(rows)


def test_word_count_splits_on_ascii_whitespace(spark):
    texts = [None, "", " \t", "a", "\na\x0bb\x0cc\rd ", "a\xa0b\x1cc\x85d \x00\x01 é"]
    docs_df = documents(spark, enumerate(texts))
    counts = docs_df.select(count_words(docs_df.text), word_count()).collect()
    assert list(map(tuple, counts)) == [(count, count) for count in (0, 0, 0, 1, 4, 3)]


def test_alignment_includes_edits_near_ends_but_excludes_low_identity_tail():
    def replace_words(positions) -> list[str]:
        return ["x" if i in positions else word for i, word in enumerate(PASSAGE)]

    assert align_chain(replace_words({2, 117}), PASSAGE, [(30, 30)], 50, 0.8) == [
        (0, 120, 0, 120, 2)
    ]
    divergent_copy = replace_words(range(60, 120, 3))
    assert align_chain(divergent_copy, PASSAGE, [(30, 30)], 50, 0.9) == [
        (0, 60, 0, 60, 0)
    ]


def test_edits_near_ends_do_not_drop_minimum_length_passage():
    source = PASSAGE[:51]
    for edit_positions in ({1}, {49}, {1, 49}, {1, 2, 3, 48, 49}):
        copy = ["x" if i in edit_positions else word for i, word in enumerate(source)]
        assert align_chain(copy, source, [(20, 20)], 50, 0.8) == [
            (0, 51, 0, 51, len(edit_positions))
        ]
        assert align_chain(copy, source, [(20, 20)], 50, 0.99) == []
    copy_with_deletion = [*source[:49], source[50]]
    assert align_chain(copy_with_deletion, source, [(20, 20)], 50, 0.8) == [
        (0, 50, 0, 51, 1)
    ]
    assert align_chain([*source[:49], "x", "y"], source, [(20, 20)], 50, 0.8) == []


def test_isolated_fragment_match_does_not_truncate_following_passage():
    copy = PASSAGE[:60]
    source = [*PASSAGE[:25], *words(30, "aside"), *PASSAGE[:60]]
    assert align_chain(copy, source, [(5, 5), (40, 95)], 50, 0.8) == [
        (0, 60, 55, 115, 0)
    ]


def test_texts_sharing_24_consecutive_words_share_a_seed():
    for rng_seed in range(1, 60):
        texts = (
            embed_passage(words(24, f"shared {rng_seed}"), i)
            for i in (rng_seed, rng_seed + 100)
        )
        left_keys, right_keys = (
            {seed[0] for seed in Matcher().seeds(text.encode())} for text in texts
        )
        assert left_keys & right_keys


@settings(deadline=None, derandomize=True)
@given(st.lists(st.lists(st.just(b"Again") | st.binary(max_size=24)).map(b" ".join)))
def test_batching_does_not_change_words_or_seeds(texts):
    matcher = Matcher(min_words=4, seed_words=2, spacing=3)
    expected_hashes = hash_words(b" ".join(texts).lower().split())
    assert matcher.parse(texts).words.tolist() == expected_hashes.tolist()
    seeds_per_text = [matcher.seeds(text).tolist() for text in texts]
    expected_seeds = [
        (*seed[:-1], i) for i, seeds in enumerate(seeds_per_text) for seed in seeds
    ]
    assert matcher.seeds(*texts).tolist() == expected_seeds


def test_seed_spans_boundary_between_repeated_word_runs():
    for i in range(10, 60):
        text = f"a{i} " * 30 + f"b{i} " * 30
        assert any(
            25 < word_pos < 30 for _, _, word_pos, *_ in Matcher().seeds(text.encode())
        )


def test_finds_precise_boundaries_of_exact_and_edited_passages(spark):
    edited = [
        "other" if i % 12 == 11 and i < 110 else word for i, word in enumerate(PASSAGE)
    ]
    texts = {
        1: embed_passage(PASSAGE, 1),
        2: embed_passage(PASSAGE, 2, before=0).replace(" ", "\n").replace("a", "A"),
        3: embed_passage(edited, 3),
        4: embed_passage([*PASSAGE[:45], *words(15, "aside"), *PASSAGE[45:90]], 4),
        5: embed_passage(PASSAGE[10:60], 5),
        6: embed_passage(PASSAGE[10:59], 6),
        7: embed_passage([*PASSAGE[60:], "|", *PASSAGE[:60]], 7),
        8: embed_passage(sorted(PASSAGE), 8),
    }
    matches = sorted(
        map(tuple, find_passages(documents(spark, texts.items())).collect())
    )
    assert matches == [
        (2, 1, 1, 121, 201, 321, 1.0),
        (3, 1, 201, 321, 201, 321, 111 / 120),
        (4, 1, 201, 306, 201, 291, 90 / 105),
        (5, 1, 201, 251, 211, 261, 1.0),
        (7, 1, 201, 261, 261, 321, 1.0),
        (7, 1, 262, 322, 201, 261, 1.0),
    ]


def test_removes_duplicates_despite_earlier_fragments_and_repeated_lines(spark):
    fragments = [embed_passage(PASSAGE[i : i + 40], i + 1) for i in range(0, 81, 10)]
    repetitive_text = " ".join(words(30, "verse") + words(13, "refrain") * 30)
    texts = [
        *fragments,
        embed_passage(PASSAGE, 101),
        embed_passage(PASSAGE, 102),
        repetitive_text,
        repetitive_text,
    ]
    result_df = remove_passages(documents(spark, enumerate(texts))).filter(
        "size(removed_ranges) > 0"
    )
    removed = {
        row.doc_id: list(map(tuple, row.removed_ranges)) for row in result_df.collect()
    }
    assert removed == {10: [(201, 321)], 12: [(0, 420)]}


def test_finds_duplicate_of_short_text_despite_earlier_fragments(spark):
    texts, expected = [], []
    for length in range(50, 62):
        passage = words(length, f"short {length}")
        texts += [
            embed_passage(passage[:45], length),
            embed_passage(passage[-45:], length + 100),
        ]
        texts += [" ".join(passage)] * 2
        expected.append((len(texts) - 1, len(texts) - 2, 0, length, 0, length, 1.0))
    matches = find_passages(documents(spark, enumerate(texts))).collect()
    assert sorted(map(tuple, matches)) == expected


def test_aligns_repeated_word_runs_on_their_boundary(spark):
    def make_runs(first_length: int, second_length: int) -> list[str]:
        return ["again"] * first_length + ["often"] * second_length

    passages = [
        make_runs(30, 0),
        make_runs(0, 30),
        make_runs(45, 45),
        make_runs(28, 28),
    ]
    rows = [
        (doc_id, embed_passage(passage, doc_id))
        for doc_id, passage in enumerate(passages, 1)
    ]
    matches = find_passages(documents(spark, rows)).collect()
    assert list(map(tuple, matches)) == [(4, 3, 201, 257, 218, 274, 1.0)]


def test_deduplicates_common_passage_with_edge_case_rows(spark):
    rows = [(doc_id, embed_passage(PASSAGE, doc_id)) for doc_id in range(1, 201)]
    rows += [rows[0], rows[5], (300, embed_passage(PASSAGE, 300, before=100_000))]
    rows += [(301, None), (302, ""), (None, " ".join(words(60, "own") * 2))]
    result = remove_passages(with_conflicting_columns(documents(spark, rows))).collect()
    assert len(result) == len(rows)
    for row in result:
        if row.doc_id in (1, 301, 302, None):
            assert (row.kept_text, row.removed_ranges, row.source_ids) == (
                row.text,
                [],
                [],
            )
        else:
            assert row.kept_text == row.text.replace(" ".join([*PASSAGE, ""]), "")
            assert row.source_ids == [1]
        assert row.n_reuses == (200 if row.doc_id == 1 else 0)
    assert_conflicting_columns_preserved(result)
    assert remove_passages(documents(spark, [])).isEmpty()


def test_report_covers_all_exact_duplicate_passages_in_sample(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    report_df = (
        fuzzy_passage_removal(spark, sample_dir)
        .join(docs_df, "doc_id")
        .orderBy("doc_id")
    )
    seen_by_width = {10: set(), 50: set()}
    for row in report_df.collect():
        tokens, repeat_starts = row.text.encode().lower().split(), {}
        for width, seen in seen_by_width.items():
            windows = [
                hash(tuple(tokens[i : i + width]))
                for i in range(len(tokens) - width + 1)
            ]
            repeat_starts[width] = [
                i for i, window in enumerate(windows) if window in seen
            ]
            seen.update(windows)
        assert row.n_removed >= len(
            {i + offset for i in repeat_starts[50] for offset in range(50)}
        )
        assert repeat_starts[10] or not row.n_removed
