"""Flatten the nested payload fields that the analysis skips into normalized tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.operators.messages import MESSAGE_FIELDS, drop_nulls, parse_records
from advertide.sinks.versioned import stored_as
from advertide.sources.tables import RECORD_KEY, read_records
from advertide.workspace import resolve_job_folder, stage_as_parquet

CHILD_TABLES = ("hashtags", "urls", "images", "rules")


def _explode_child_rows(
    parent_df: DataFrame, array_col: str, index_col: str, *parent_key: str
) -> DataFrame:
    key_cols = [*RECORD_KEY, *parent_key]
    exploded_df = parent_df.select(
        *key_cols, F.posexplode(array_col).alias(index_col, "entry")
    )
    return exploded_df.select(*key_cols, index_col, "entry.*")


def build_entity_tables(records: DataFrame) -> dict[str, DataFrame]:
    """Build the ``messages`` table and child tables keyed by record key and array index.

    Payloads are parsed once and staged as Parquet, so each table reads only the columns it needs.
    """
    scalar_cols = ("id", "author_id", "event_time", "source")
    nested_cols = ("entities", "geo", "matching_rules")
    with_text_df = drop_nulls(
        parse_records(records, *MESSAGE_FIELDS, "source", *nested_cols), "text"
    )
    parsed_df = stage_as_parquet(
        with_text_df.select(*RECORD_KEY, *scalar_cols, *nested_cols)
    )

    coordinates = F.col("geo.coordinates.coordinates")
    point = F.when(
        (F.size(coordinates) == 2) & F.forall(coordinates, F.isnotnull), coordinates
    )
    geo_cols = ("geo.place_id", point[0].alias("longitude"), point[1].alias("latitude"))
    urls_df = _explode_child_rows(parsed_df, "entities.urls", "url_no")
    return {
        "messages": parsed_df.select(*RECORD_KEY, *scalar_cols, *geo_cols),
        "hashtags": _explode_child_rows(parsed_df, "entities.hashtags", "hashtag_no"),
        "urls": urls_df.drop("images"),
        "images": _explode_child_rows(urls_df, "images", "image_no", "url_no"),
        "rules": _explode_child_rows(parsed_df, "matching_rules", "rule_no"),
    }


def load_entities(records: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Overwrite the entity tables and return them as read back from storage."""
    tables = build_entity_tables(records)
    return {
        name: stored_as(df, f"{folder}/{name}", "load") for name, df in tables.items()
    }


@job
def payload_entity_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load app, location, hashtags, URLs, images and rules into tables; return counts per message.

    Each record with text produces a row in ``messages``, and each element of its arrays produces a
    row in a child table.
    """
    tables = load_entities(
        read_records(spark, data_dir), resolve_job_folder(spark, "entities", out_dir)
    )
    children_df = reduce(
        DataFrame.union,
        (
            tables[name].select(*RECORD_KEY, F.lit(name).alias("child"))
            for name in CHILD_TABLES
        ),
    )
    counts_df = children_df.groupBy(*RECORD_KEY).agg(
        *(F.count_if(children_df.child == name).alias(name) for name in CHILD_TABLES)
    )
    messages_df = tables["messages"].drop("author_id", "event_time")
    return messages_df.join(counts_df, list(RECORD_KEY), "left").fillna(0, CHILD_TABLES)
