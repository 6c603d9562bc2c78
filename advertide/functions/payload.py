"""Schema, strict parsing and serialisation of the JSON wire payload.

``from_json`` stops after the first value, so it accepts an object with trailing garbage. To parse
strictly in a single pass, the payload is framed as ``{"items": [SENTINEL, PAYLOAD, SENTINEL]}``.
The sentinel is generated randomly per process, so a producer cannot forge it. The sentinels are
the first and third items only if the payload is exactly one complete JSON value.
"""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from advertide.functions.times import WIRE_TIME_FORMAT

_HASHTAG_SCHEMA = "struct<start: int, end: int, tag: string>"
_IMAGE_SCHEMA = "struct<url: string, width: int, height: int>"
_URL_SCHEMA = (
    "struct<start: int, end: int, url: string, expanded_url: string, display_url: string, "
    f"images: array<{_IMAGE_SCHEMA}>, status: int, title: string, description: string, "
    "unwound_url: string>"
)
_POINT_SCHEMA = "struct<type: string, coordinates: array<double>>"

# Fields of the payload's ``data`` object, mapped to their DDL types.
DATA_FIELDS = {
    "id": "string",
    "text": "string",
    "author_id": "string",
    "created_at": "string",
    "source": "string",
    "entities": f"struct<hashtags: array<{_HASHTAG_SCHEMA}>, urls: array<{_URL_SCHEMA}>>",
    "geo": f"struct<coordinates: {_POINT_SCHEMA}, place_id: string>",
}

# Top-level fields other than ``data``, mapped to their DDL types.
TOP_LEVEL_FIELDS = {"matching_rules": "array<struct<id: string, tag: string>>"}

_SENTINEL_FIELD = "_mark"
_SENTINEL = secrets.token_urlsafe(12)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def build_payload_schema(field_names: Iterable[str]) -> str:
    """Build a DDL schema for the given fields; the parser skips all other payload fields."""
    field_names = set(field_names)
    data_fields = [
        f"{name}: {dtype}" for name, dtype in DATA_FIELDS.items() if name in field_names
    ]
    fields = [
        f"{name}: {dtype}"
        for name, dtype in TOP_LEVEL_FIELDS.items()
        if name in field_names
    ]
    if data_fields:
        fields.append(f"data: struct<{', '.join(data_fields)}>")
    return f"struct<{', '.join([*fields, f'{_SENTINEL_FIELD}: string'])}>"


def parse_framed_payload(value: Column, item_schema: str) -> Column:
    """Frame a payload and parse it into ``items`` and the corrupt-record field ``fault``."""
    sentinel = f'{{"{_SENTINEL_FIELD}":"{_SENTINEL}"}}'
    framed = F.concat(F.lit(f'{{"items":[{sentinel},'), value, F.lit(f",{sentinel}]}}"))
    return F.from_json(
        framed, f"items array<{item_schema}>, fault string", _STRICT_JSON_OPTIONS
    )


def is_valid_frame(frame: Column) -> Column:
    """Check that the frame parsed without error and has exactly one value between its sentinels."""
    items = frame["items"]
    has_start_sentinel, has_end_sentinel = (
        F.get(items, i)[_SENTINEL_FIELD].cast("string").eqNullSafe(_SENTINEL)
        for i in (0, 2)
    )
    return (
        frame["fault"].isNull()
        & (F.size(items) == 3)
        & has_start_sentinel
        & has_end_sentinel
    )


def unwrap_frame(frame: Column) -> Column:
    return F.get(frame["items"], 1)


def encode_payload(
    message_id: Column,
    text: Column,
    author_id: Column,
    created_at: Column,
    rule_tags: Column,
) -> Column:
    """Serialise a message as a single JSON line in the feed's wire format."""
    data = F.struct(
        message_id.cast("string").alias("id"),
        text.alias("text"),
        author_id.cast("string").alias("author_id"),
        created_at.alias("created_at"),
    )
    rules = F.transform(rule_tags, lambda tag: F.struct(tag.alias("tag")))
    payload = F.struct(data.alias("data"), rules.alias("matching_rules"))
    return F.to_json(payload, {"timestampFormat": WIRE_TIME_FORMAT, "timeZone": "UTC"})
