"""Decode and parse topic records into messages, and derive their event time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertide.functions.payload import (
    TOP_LEVEL_FIELDS,
    unwrap_frame,
    is_valid_frame,
    build_payload_schema,
    parse_framed_payload,
)
from advertide.functions.times import event_time
from advertide.operators.evaluation import with_column_evaluated_once

MESSAGE_FIELDS = ("id", "text", "author_id", "event_time")


def decode_records(records: DataFrame) -> DataFrame:
    """Add ``value``, the record's payload cast to a string."""
    return records.withColumn("value", F.col("msg_value").cast("string"))


def parse_values(df: DataFrame, *fields: str) -> DataFrame:
    """Parse the JSON payload in ``value`` once per row and add the given fields as columns.

    Each field is a payload field or ``event_time``. If the payload is not a single complete JSON
    object, all fields and the added ``payload`` struct are null. Malformed payloads never raise.
    """
    json_fields = ["created_at" if name == "event_time" else name for name in fields]
    value = F.col("value")
    frame = F.col("frame")
    payload = F.col("payload")

    def get_field(name: str) -> Column:
        return payload[name] if name in TOP_LEVEL_FIELDS else payload["data"][name]

    # Spark reports malformed JSON and field type mismatches in the same way. To tell them apart,
    # reparse the few failing payloads with no fields, which can only fail on a syntax error.
    is_valid = is_valid_frame(frame)
    framed = with_column_evaluated_once(
        df, "frame", parse_framed_payload(value, build_payload_schema(json_fields))
    )
    framed = with_column_evaluated_once(
        framed,
        "syntax",
        F.when(~is_valid, parse_framed_payload(value, build_payload_schema([]))),
    )
    content = F.when(is_valid | is_valid_frame(F.col("syntax")), unwrap_frame(frame))
    parsed = with_column_evaluated_once(framed, "payload", content).drop(
        "frame", "syntax"
    )
    if "event_time" in fields:
        parsed = with_column_evaluated_once(
            parsed, "event_time", event_time(get_field("created_at"))
        )
    return parsed.select(
        "*", *(get_field(name).alias(name) for name in fields if name in json_fields)
    )


def parse_records(records: DataFrame, *fields: str) -> DataFrame:
    """Decode topic records and add the named payload fields; see ``parse_values``."""
    return parse_values(decode_records(records), *fields)


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    for name in columns:
        df = df.filter(F.isnotnull(name))
    return df
