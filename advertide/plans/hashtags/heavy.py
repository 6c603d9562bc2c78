"""Find heavy-hitter hashtags with frequent-item sketches, without counting the long tail."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.entities import hashtags
from advertide.sources.tables import read_table

# This sketch size bounds the error of each count to about 0.02% of total uses.
_MAX_TRACKED_TAGS = 10_000

# Pre-merge per-task sketches into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def find_frequent_hashtags(posts: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return hashtags whose estimated ``uses`` reach ``min_share`` of the exact ``total_uses``.

    Posts are not deduplicated, so this scans one nested column once and shuffles no input rows.
    """
    max_tracked = F.lit(_MAX_TRACKED_TAGS)
    tags = posts.select(F.explode(hashtags(posts.entities)).alias("hashtag"))
    groups = tags.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        "group"
    )
    sketches = groups.agg(
        F.call_function("approx_top_k_accumulate", tags.hashtag, max_tracked).alias(
            "sketch"
        ),
        F.count("*").alias("uses"),
    )
    merged = sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", sketches.sketch, max_tracked).alias(
            "sketch"
        ),
        F.sum("uses").alias("total_uses"),
    )
    k = F.lit(2 * math.ceil(1 / min_share))
    top_k = F.call_function("approx_top_k_estimate", merged.sketch, k)
    counts = merged.select(F.inline(top_k), "total_uses").toDF(
        "hashtag", "uses", "total_uses"
    )
    return counts.filter(counts.uses >= counts.total_uses * min_share)


@job
def approx_heavy_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for all hashtags that account for roughly 0.5% or more of total uses.

    The error is within 0.1% of ``total_uses``. Posts are not deduplicated.
    """
    return find_frequent_hashtags(read_table(spark, data_dir, "posts"))
