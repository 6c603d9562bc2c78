"""Detect schema drift by profiling payload fields and their JSON types."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.payload import (
    unwrap_frame,
    is_valid_frame,
    parse_framed_payload,
)
from advertide.functions.times import to_utc_date
from advertide.operators.evaluation import with_column_evaluated_once
from advertide.operators.messages import decode_records, drop_nulls
from advertide.session import session_settings
from advertide.sources.tables import read_records
from advertide.workspace import staged

_JSON_OBJECT_SCHEMA = "map<string, variant>"

# Sentinel emitted once per payload, so daily totals are computed in the same pass.
_ALL_PAYLOADS_KEY = ""


def _json_type(value: Column) -> Column:
    """Return the JSON type name, checking for objects first to avoid inferring their schema."""
    is_object = F.try_variant_get(value, "$", "struct<unused: string>").isNotNull()
    spark_type = F.when(is_object, "OBJECT").otherwise(
        F.substring_index(F.schema_of_variant(value), "<", 1)
    )
    type_names = F.str_to_map(
        F.lit("OBJECT:object,ARRAY:array,STRING:string,BOOLEAN:boolean,VOID:null")
    )
    return F.coalesce(F.try_element_at(type_names, spark_type), F.lit("number"))


def _extract_typed_paths(fields: Column, prefix: str) -> Column:
    """Return ``type:path`` for each field of an object, or an empty array if it is null."""

    def to_typed_path(field: Column) -> Column:
        return F.concat(_json_type(field["value"]), F.lit(f":{prefix}"), field["key"])

    return F.coalesce(F.transform(F.map_entries(fields), to_typed_path), F.array())


def profile_payload_fields(records: DataFrame) -> DataFrame:
    """Count payloads containing each top-level or ``data`` field, by arrival day and JSON type."""
    framed = with_column_evaluated_once(
        decode_records(records),
        "frame",
        parse_framed_payload(F.col("value"), _JSON_OBJECT_SCHEMA),
    )
    valid = framed.filter(is_valid_frame(framed.frame))
    payloads = drop_nulls(
        valid.withColumn("members", unwrap_frame(framed.frame)), "members"
    )

    data = F.try_variant_get(
        F.try_element_at("members", F.lit("data")), "$", _JSON_OBJECT_SCHEMA
    )
    entries = F.concat(
        F.lit([_ALL_PAYLOADS_KEY]),
        _extract_typed_paths(payloads.members, ""),
        _extract_typed_paths(data, "data."),
    )
    exploded = payloads.select(
        to_utc_date(payloads.msg_time).alias("day"),
        F.explode(F.array_distinct(entries)).alias("entry"),
    )
    with session_settings(
        records.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        counts = staged(
            exploded.groupBy("day", "entry").agg(F.count("*").alias("records"))
        )

    is_total = counts.entry == _ALL_PAYLOADS_KEY
    daily_totals = counts.filter(is_total).select(
        "day", counts.records.alias("payloads")
    )
    type_and_path = F.split("entry", ":", 2)
    field_counts = counts.filter(~is_total).join(F.broadcast(daily_totals), "day")
    return field_counts.select(
        "day",
        type_and_path[1].alias("path"),
        type_and_path[0].alias("json_type"),
        "records",
        (F.col("records") / F.col("payloads")).alias("share"),
    )


@job
def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types seen each day, including those outside the fixed schema.

    Covers top-level fields and those directly under ``data``. A new ``path`` or a change in
    ``share`` is an early sign of schema drift in the feed.
    """
    return profile_payload_fields(read_records(spark, data_dir))
