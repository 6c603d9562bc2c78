"""Cluster authors by behaviour: job boards, recruiters, sharers and casual users."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.text import is_repost
from advertide.learning.clustering import fit_clusters
from advertide.operators.messages import drop_nulls
from advertide.operators.posts import deduplicate_posts, with_links
from advertide.operators.scoring import with_advert_flag
from advertide.sinks.reports import write_report
from advertide.sources.tables import read_posts
from advertide.workspace import resolve_job_folder, staged

FEATURE_COLUMNS = ("log_posts", "high_share", "link_share", "repost_share")


def build_author_features(posts: DataFrame) -> DataFrame:
    """Compute each author's log post count and shares of adverts, posts with links and reposts."""
    post_flags = deduplicate_posts(
        with_advert_flag(with_links(drop_nulls(posts, "author_id"))),
        "author_id",
        F.col("is_high").alias("high"),
        (F.size("links") > 0).alias("link"),
        is_repost(posts.text).alias("repost"),
    )
    flag_columns = ("high", "link", "repost")
    shares = [
        F.avg(post_flags[name].cast("int")).alias(f"{name}_share")
        for name in flag_columns
    ]
    return post_flags.groupBy("author_id").agg(
        F.log(F.count("*")).alias("log_posts"), *shares
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*FEATURE_COLUMNS)))


def with_segments(features: DataFrame, n_segments: int = 5) -> DataFrame:
    """Add each author's k-means ``segment``, fitting identical features as one weighted point."""
    weighted_points = staged(features.groupBy(*FEATURE_COLUMNS).count())
    kmeans = KMeans(
        k=n_segments, weightCol="count", predictionCol="segment", maxIter=300, tol=1e-5
    )
    model = fit_clusters(kmeans, _with_feature_vector(weighted_points))
    return model.transform(_with_feature_vector(features)).drop("features")


def summarise_segments(segmented: DataFrame) -> DataFrame:
    """Return the author count and mean feature values for each segment."""
    means = [F.avg(name).alias(name) for name in FEATURE_COLUMNS]
    return segmented.groupBy("segment").agg(F.count("*").alias("authors"), *means)


@job
def author_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster authors into five behavioural segments and write a summary report.

    Segments tend to correspond to job boards, recruiters, sharers and casual users, but the segment
    ids are arbitrary. Returns one row per author.
    """
    segmented = with_segments(
        staged(build_author_features(read_posts(spark, data_dir)))
    )
    write_report(
        summarise_segments(segmented),
        resolve_job_folder(spark, "segments", out_dir),
        "segments",
    )
    return segmented
