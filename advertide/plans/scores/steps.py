"""Per-record output of each analysis step, for debugging how a message was counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.scores import split_keywords
from advertide.functions.terms import KEYWORD_SEPARATOR
from advertide.functions.text import to_search_bytes
from advertide.operators.messages import drop_nulls, parse_records
from advertide.operators.scoring import with_scores
from advertide.sources.tables import RECORD_KEY, read_records


def _read_payload_fields(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return parse_records(read_records(spark, data_dir), *fields).select(
        *RECORD_KEY, *fields
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_nulls(_read_payload_fields(spark, data_dir, "text"), "text")


@job
def payload_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the four fields parsed from each record's payload; all null if it is malformed."""
    return _read_payload_fields(
        spark, data_dir, "id", "text", "author_id", "created_at"
    )


@job
def event_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each record's raw timestamp alongside its parsed event time."""
    return _read_payload_fields(spark, data_dir, "created_at", "event_time")


@job
def text_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each message's lowercased text, as used for term matching."""
    lowercase_text = to_search_bytes(F.col("text")).cast("string")
    return _texts(spark, data_dir).select(*RECORD_KEY, lowercase_text.alias("lowered"))


@job
def intent_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether each message signals hiring intent, and which intent terms matched."""
    return with_scores(_texts(spark, data_dir)).select(
        *RECORD_KEY,
        (F.size("intents") > 0).alias("has_intent"),
        F.array_join("intents", KEYWORD_SEPARATOR).alias("intents"),
    )


@job
def topic_match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each message's distinct topic term count and confidence score."""
    scored = with_scores(_texts(spark, data_dir))
    return scored.select(
        *RECORD_KEY, F.size("topics").alias("topic_count"), "confidence"
    )


@job
def keyword_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each message's keywords as the detail table stores them."""
    return with_scores(_texts(spark, data_dir)).select(*RECORD_KEY, "keywords")


@job
def keyword_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the rows that each message adds to the keyword counter."""
    keyword = F.explode(split_keywords(F.col("keywords"))).alias("keyword")
    return keyword_extract(spark, data_dir).select(*RECORD_KEY, keyword)
