"""Score the archive against user-defined term lists."""

from pyspark.sql import DataFrame, SparkSession

from advertide.catalog import job
from advertide.operators.posts import deduplicate_posts
from advertide.operators.watch_lists import (
    score_against_lists,
    skipped_terms,
    get_valid_terms,
)
from advertide.sinks.reports import write_report
from advertide.sources.tables import read_posts, read_table
from advertide.workspace import resolve_job_folder


@job
def custom_term_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every post against each watch list it matches, and report invalid terms.

    Scoring works as it does for the standard terms, with each list's topic term count as the
    divisor. Lists may be of any length.
    """
    watch_terms = read_table(spark, data_dir, "watch_terms")
    folder = resolve_job_folder(spark, "custom_scoring", out_dir)
    write_report(skipped_terms(watch_terms), folder, "skipped_terms")
    texts = read_posts(spark, data_dir).select("post_id", "text")
    scored = score_against_lists(texts, get_valid_terms(watch_terms))
    return deduplicate_posts(scored, "list_name", "confidence", "keywords")
