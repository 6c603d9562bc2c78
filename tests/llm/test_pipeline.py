"""Tests for each stage of the corpus pipeline. All texts and PII are synthetic."""

from collections import Counter

import pyarrow.parquet as pq

from advertide.llm.frames import read_corpus_table, stored
from corpus_pipeline import STAGES, run
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_arrow_table,
    assert_conflicting_columns_preserved,
    prose,
    with_conflicting_columns,
)

BENCHMARK_QUESTION = prose(20, "question")
CLEAN_DOCS = {i: prose(80 + 9 * i, i) for i in range(60)}
LOW_QUALITY_DOCS = {
    100 + i: prose(80 + 9 * i, -i).replace(" ", "### ") for i in range(60)
}
EDGE_CASE_DOCS = {
    200: CLEAN_DOCS[7],
    201: prose(50_000, "long"),
    202: prose(50_000, "long") + " More.",
    203: f"{prose(90, 'leak')} {BENCHMARK_QUESTION}",
    204: f"{prose(200, 'private')} ann@example.org",
    None: prose(99, "no id"),
}


def write_corpus(corpus_dir, texts: list[tuple], labels: list[tuple]) -> str:
    sources = ["web", "books", None]
    rows = [
        (
            doc_id,
            text,
            None,
            sources[(doc_id or 0) % 3],
            None if text is None else len(text),
        )
        for doc_id, text in texts
    ]
    tables = {
        "documents": make_arrow_table(rows, DOCUMENT_SCHEMA),
        "labels": make_arrow_table(labels, "doc_id long, quality int"),
        "benchmark": make_arrow_table(
            [(1, BENCHMARK_QUESTION)] if texts else [], "item_id long, text string"
        ),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def collect_stage_results(spark, corpus_dir: str) -> list[list]:
    docs_df = with_conflicting_columns(
        read_corpus_table(spark, corpus_dir, "documents")
    )
    input_dtypes, results = docs_df.dtypes, []
    for _, stage in STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stored(stage(spark, docs_df, corpus_dir))
        results.append(docs_df.collect())
        assert_conflicting_columns_preserved(results[-1])
    return results


def test_each_stage_affects_only_targeted_rows(spark, tmp_path):
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in [*CLEAN_DOCS, *LOW_QUALITY_DOCS]
    ]
    corpus_dir = write_corpus(
        tmp_path, list((CLEAN_DOCS | LOW_QUALITY_DOCS | EDGE_CASE_DOCS).items()), labels
    )
    *stage_results, mixed = collect_stage_results(spark, corpus_dir)
    filtered, deduplicated, decontaminated, masked = (
        {row.doc_id: row for row in rows} for rows in stage_results
    )

    assert filtered.keys() == CLEAN_DOCS.keys() | EDGE_CASE_DOCS.keys()
    assert filtered.items() - deduplicated.items() == {
        (200, filtered[200]),
        (202, filtered[202]),
    }
    assert deduplicated.items() - decontaminated.items() == {(203, filtered[203])}
    assert decontaminated.items() - masked.items() == {(204, filtered[204])}
    assert masked[204].text.endswith(". <EMAIL>") and masked[204].n_chars == len(
        masked[204].text
    )
    assert {tuple(row)[:-1] for row in mixed} <= set(map(tuple, masked.values()))
    assert max(Counter(row.doc_id for row in mixed).values()) == 2


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    texts = [
        (1, None),
        (2, ""),
        (3, CLEAN_DOCS[3]),
        (3, CLEAN_DOCS[3]),
        (3, CLEAN_DOCS[4]),
        (None, None),
    ]
    filtered, *intermediate_results, mixed = collect_stage_results(
        spark, write_corpus(tmp_path, texts, [(None, None)])
    )
    assert len(filtered) == len(texts)
    for rows in intermediate_results:
        assert Counter(tuple(row)[:2] for row in rows) == Counter(
            [texts[0], texts[2], texts[4]]
        )
    assert {row.text for row in mixed} == {CLEAN_DOCS[3], CLEAN_DOCS[4]}


def test_empty_tables_produce_empty_mix(spark, tmp_path):
    mixed_df = run(spark, write_corpus(tmp_path, [], []))
    assert (
        mixed_df.isEmpty()
        and mixed_df.columns == "doc_id text lang source n_chars copy".split()
    )
