"""Tests that jobs with exact results match their reference SQL and all jobs handle empty input."""

import re
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from advertide.catalog import get_all_jobs
from advertide.statements import load_library_statements
from tests.comparison import assert_matches_sql

JOBS = get_all_jobs()
STATEMENTS = load_library_statements()
JOBS_DOC = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")

# These reports emit one row per term, lateness threshold or setting, regardless of the input.
EMPTY_INPUT_ROW_COUNTS = {
    "substring_hit_audit": 43,
    "rule_term_contribution": 20,
    "late_loss_by_delay": 6,
    "score_tuning_job": 77,
}


@pytest.fixture(scope="module")
def result_of(spark, sample_dir, awkward_dir, empty_dir):
    """Return a cached result lookup. Each job runs on its datasets concurrently to save time."""

    def run_job(name, input_dir):
        return JOBS[name](spark, input_dir).toArrow()

    @cache
    def run_on_datasets(name):
        input_dirs = (
            [sample_dir, awkward_dir, empty_dir] if name in STATEMENTS else [empty_dir]
        )
        with ThreadPoolExecutor() as pool:
            return {
                input_dir: pool.submit(run_job, name, input_dir)
                for input_dir in input_dirs
            }

    return lambda name, input_dir: run_on_datasets(name)[input_dir].result()


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(result_of, data_dir, name):
    assert_matches_sql(result_of(name, data_dir), STATEMENTS[name], data_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_documented_columns_on_empty_input(result_of, empty_dir, name):
    result = result_of(name, empty_dir)
    columns_match = re.search(
        rf"### \[{name}\].*?Columns: ([^#]*)", JOBS_DOC, re.DOTALL
    )
    assert result.column_names == re.findall(r"\w+", columns_match[1])
    assert result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
