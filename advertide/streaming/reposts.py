"""Track which adverts are reposted, using a stream-stream join of reposts and original posts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.text import is_repost, extract_repost_body
from advertide.functions.times import HOUR, to_period_index, seconds_between
from advertide.operators.messages import drop_nulls
from advertide.operators.posts import deduplicate_locally
from advertide.operators.scoring import filter_likely_adverts
from advertide.operators.watermarks import STREAM_TIME_COLUMN, with_watermark
from advertide.sources.tables import stream_table
from advertide.streaming.runner import ROCKSDB_STATE_SETTINGS, drain_to_table

REPOST_SALT_BUCKETS = 8

STREAM_JOIN_SETTINGS = {
    **ROCKSDB_STATE_SETTINGS,
    # Keeps both sides of the join in one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # Both sides come from the same stream, so an idle side need not stall the watermark.
    "spark.sql.streaming.multipleWatermarkPolicy": "max",
}


def _prepare_join_side(posts: DataFrame, text: Column, lateness: str) -> DataFrame:
    """Watermark and deduplicate posts, hashing the text to keep it out of the state store."""
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    hashed = posts.filter(text.isNotNull()).select(
        "post_id", "author_id", "created_at", digest
    )
    watermarked = with_watermark(deduplicate_locally(hashed), "created_at", lateness)
    deduplicated = watermarked.dropDuplicates(["post_id", STREAM_TIME_COLUMN])
    return deduplicated.withColumn("hour", to_period_index(F.col("created_at"), HOUR))


def _salt_join_side(
    posts: DataFrame, salt_col: str, salt_buckets: Mapping[str, int]
) -> DataFrame:
    """Hash each post to a ``salt_col`` bucket and replicate it across the other side's buckets."""
    for name, num_buckets in salt_buckets.items():
        hash_bucket = F.pmod(F.hash("post_id"), F.lit(num_buckets))
        all_buckets = F.explode(F.lit(list(range(num_buckets))))
        posts = posts.withColumn(name, hash_bucket if name == salt_col else all_buckets)
    return posts


def repost_pairs(
    posts: DataFrame,
    lateness: str = "1 hour",
    original_parts: int = 1,
    repost_parts: int = REPOST_SALT_BUCKETS,
) -> DataFrame:
    """Join each likely advert to the reposts of its exact text that follow within an hour.

    The join key includes the clock hour, and each repost is replicated to its own hour and the
    previous one. A text that is posted all week is therefore spread over many tasks and compared
    only with posts close in time. The time bound lets Spark evict state that can no longer match.

    To reduce skew, reposts with the same text and hour are salted into ``repost_parts`` buckets,
    which spreads a viral advert over that many tasks. Salting one side multiplies the other side's
    state, and the bucket counts cannot be changed for an existing checkpoint.
    """
    valid_posts = drop_nulls(posts, "created_at", "text")
    text = F.col("text")
    originals = _prepare_join_side(
        filter_likely_adverts(valid_posts.filter(~is_repost(text))), text, lateness
    )
    reposts = _prepare_join_side(valid_posts, extract_repost_body(text), lateness)
    replicated = reposts.withColumn(
        "hour", F.explode(F.array(reposts.hour, reposts.hour - 1))
    )

    salt_buckets = {"original_part": original_parts, "repost_part": repost_parts}
    conditions = [
        *(
            f"original.{key} = repost.{key}"
            for key in ("digest", "hour", *salt_buckets)
        ),
        f"repost.{STREAM_TIME_COLUMN} >= original.{STREAM_TIME_COLUMN}",
        f"repost.{STREAM_TIME_COLUMN} <= original.{STREAM_TIME_COLUMN} + INTERVAL 1 HOUR",
    ]
    original = _salt_join_side(originals, "original_part", salt_buckets).alias(
        "original"
    )
    repost = _salt_join_side(replicated, "repost_part", salt_buckets).alias("repost")
    pairs = original.join(repost, F.expr(" AND ".join(conditions)))
    delay = seconds_between(F.col("original.created_at"), F.col("repost.created_at"))
    return pairs.select(
        F.col("original.post_id").alias("original_id"),
        F.col("repost.post_id").alias("repost_id"),
        F.col("original.author_id").alias("original_author_id"),
        F.col("repost.author_id").alias("repost_author_id"),
        delay.alias("delay_seconds"),
    )


@job
def stream_repost_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    original_parts: int = 1,
    repost_parts: int = REPOST_SALT_BUCKETS,
) -> DataFrame:
    """Append each pair of a likely advert and a matching repost made within an hour.

    Reposts do not reference their original, so each is matched to every advert with the same text
    in the preceding hour. ``original_parts`` and ``repost_parts`` set the number of salt buckets
    used to spread posts with the same text and hour across tasks.
    """
    posts = stream_table(spark, data_dir, "posts")
    pairs = repost_pairs(
        posts, original_parts=original_parts, repost_parts=repost_parts
    )
    return drain_to_table(pairs, "repost_pairs", out_dir, STREAM_JOIN_SETTINGS)
