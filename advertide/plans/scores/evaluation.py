"""Evaluate the confidence score against manual labels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.scores import score_in_thousandths
from advertide.functions.terms import DEFAULT_TERMS, TermLists
from advertide.operators.posts import (
    get_labelled_texts,
    get_latest_labels,
    join_post_texts,
)
from advertide.operators.scoring import with_scores
from advertide.sources.tables import read_posts, read_table


def count_labels_by_score(
    posts: DataFrame, labels: DataFrame, terms: TermLists = DEFAULT_TERMS
) -> DataFrame:
    """Count labelled ``posts`` and true ``adverts`` for each ``score`` in thousandths.

    The score depends only on a count of terms, so there is about one row per topic term at most.
    """
    scored = with_scores(get_labelled_texts(posts, labels), terms)
    by_score = scored.groupBy(score_in_thousandths(scored.confidence).alias("score"))
    return by_score.agg(
        F.count("*").alias("posts"), F.count_if("is_job_ad").alias("adverts")
    )


def compute_threshold_metrics(label_counts: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall at each inclusive score threshold."""
    cumulative_window = Window.orderBy(F.desc("score"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    positives = F.sum("adverts")
    negatives = F.sum(label_counts.posts - label_counts.adverts)
    true_pos = positives.over(cumulative_window)
    false_pos = negatives.over(cumulative_window)
    return label_counts.select(
        label_counts.score.alias("threshold"),
        true_pos.alias("true_pos"),
        false_pos.alias("false_pos"),
        (positives.over(total_window) - true_pos).alias("false_neg"),
        (negatives.over(total_window) - false_pos).alias("true_neg"),
        (true_pos / (true_pos + false_pos)).alias("precision"),
        F.try_divide(true_pos, positives.over(total_window)).alias("recall"),
    )


def find_label_conflicts(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return posts that have text and conflicting labels, with their latest label and score.

    ``verdict`` is the latest label. ``outvoted`` is true if most of the post's labels differ from it.
    """
    label_counts = labels.groupBy("post_id").agg(
        F.count_if(labels.is_job_ad).alias("advert_labels"),
        F.count_if(~labels.is_job_ad).alias("other_labels"),
    )
    conflicts = label_counts.filter("advert_labels > 0 AND other_labels > 0")
    texts = join_post_texts(conflicts.join(get_latest_labels(labels), "post_id"), posts)
    advert_margin = F.col("advert_labels") - F.col("other_labels")
    return with_scores(texts).select(
        *label_counts.columns,
        F.col("is_job_ad").alias("verdict"),
        F.when(F.col("is_job_ad"), advert_margin < 0)
        .otherwise(advert_margin > 0)
        .alias("outvoted"),
        "confidence",
        "text",
    )


@job
def label_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List posts with conflicting labels for review before they are used to train a model.

    Each row includes the text and its score, so reviewers need no further lookups.
    """
    return find_label_conflicts(
        read_posts(spark, data_dir), read_table(spark, data_dir, "post_labels")
    )


@job
def score_label_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the score's precision and recall on labelled posts, at every possible threshold.

    Thresholds are scores in thousandths. Posts at or above a threshold are classified as adverts.
    """
    labels = read_table(spark, data_dir, "post_labels")
    return compute_threshold_metrics(
        count_labels_by_score(read_posts(spark, data_dir), labels)
    )
