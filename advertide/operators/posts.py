"""Deduplicate archived posts and enrich them with links and manual labels."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertide.functions.entities import links
from advertide.operators.evaluation import with_column_evaluated_once
from advertide.operators.kernels import first_rows
from advertide.operators.messages import drop_nulls
from advertide.operators.sizing import (
    BROADCAST_THRESHOLD_BYTES,
    prepare_lookup_table,
    estimate_size_bytes,
)
from advertide.workspace import staged


def deduplicate_posts(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per post with ``post_id`` and the given columns.

    Rows that share a ``post_id`` are exact duplicates. Callers therefore derive their columns
    first, so only those values are shuffled, after map-side deduplication.
    """
    return df.select("post_id", *columns).distinct()


def deduplicate_post_texts(
    posts: DataFrame, broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Return deduplicated ``post_id`` and non-null ``text``, for jobs that need the full text.

    Duplicates are detected by ID, so only their texts are shuffled. If the duplicate IDs are too
    large to broadcast, the joins would shuffle every text anyway, so a plain ``distinct`` is used.
    """
    texts = drop_nulls(posts, "text").select("post_id", "text")
    duplicate_ids = staged(
        posts.groupBy("post_id").count().filter("count > 1").select("post_id")
    )
    if estimate_size_bytes(duplicate_ids) > broadcast_bytes:
        return texts.distinct()
    duplicates = texts.join(F.broadcast(duplicate_ids), "post_id", "left_semi")
    return texts.join(F.broadcast(duplicate_ids), "post_id", "left_anti").union(
        duplicates.distinct()
    )


def deduplicate_locally(posts: DataFrame) -> DataFrame:
    """Deduplicate posts within each Arrow batch, without a shuffle or state.

    Duplicates across batches remain. Streaming ``dropDuplicates`` has no map-side step of its own,
    and would send every duplicate of a hot key to one task.
    """
    return posts.mapInArrow(partial(first_rows, key="post_id"), posts.schema)


def with_links(posts: DataFrame) -> DataFrame:
    """Replace ``entities`` with the post's distinct ``links``."""
    return with_column_evaluated_once(posts, "links", links(posts.entities)).drop(
        "entities"
    )


def filter_posts_with_links(posts: DataFrame) -> DataFrame:
    """Return the posts that have at least one link, with their ``links``."""
    return with_links(posts).filter(F.size("links") > 0)


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return ``is_job_ad`` and ``job_family`` from each post's latest non-skipped label."""
    latest = F.max(F.struct("labeled_at", "label_id", "is_job_ad", "job_family"))
    latest_labels = (
        drop_nulls(labels, "is_job_ad").groupBy("post_id").agg(latest.alias("label"))
    )
    return latest_labels.select("post_id", "label.is_job_ad", "label.job_family")


def join_post_texts(df: DataFrame, posts: DataFrame) -> DataFrame:
    """Join ``text`` onto a DataFrame with one row per ``post_id``, dropping unmatched rows."""
    texts = drop_nulls(posts, "text").select("post_id", "text")
    return texts.join(prepare_lookup_table(df), "post_id").distinct()


def get_labelled_texts(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per labelled post with text. Joining first leaves fewer rows to score."""
    return join_post_texts(get_latest_labels(labels), posts)
