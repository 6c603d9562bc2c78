"""Tests that reports with an SQL equivalent match that query's result in DuckDB."""

import duckdb
import pytest

from advertide.llm import queries, statements
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION_SQL),
        (queries.maximal_chats, statements.MAXIMAL_CHATS_SQL),
        (queries.nearest_embeddings, statements.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["contamination", "chats", "search"],
)
def test_report_matches_reference_sql(spark, sample_dir, report, statement):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark", "conversations", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(statement).to_arrow_table()
    result = report(spark, sample_dir).toArrow()
    assert expected.num_rows and result.column_names == expected.column_names
    assert_same_rows(result, expected)
