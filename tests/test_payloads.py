"""Tests for parsing, validating and serializing message payloads."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from advertide.functions.payload import encode_payload
from advertide.operators.messages import MESSAGE_FIELDS, parse_records, parse_values
from advertide.plans.health.census import profile_payload_fields
from tests.awkward import MALFORMED_PAYLOADS, TEXTS, INVALID_TIMESTAMPS
from tests.builders import ADVERT_TEXT, at, frame, payload, make_post, records
from tests.comparison import collect_sorted_rows


def parse_and_collect(spark, values, *fields):
    parsed = parse_records(frame(spark, "topic_records", records(values)), *fields)
    return [
        row[1:] for row in collect_sorted_rows(parsed.select("msg_offset", *fields))
    ]


def make_corrupted_payloads():
    """Corrupt a synthetic payload at each position by truncation, deletion or substitution."""
    entities = {
        "hashtags": [{"start": 10, "tag": "job"}],
        "urls": [{"images": [{"width": 12}]}],
    }
    geo = {"coordinates": {"coordinates": [-1.5, 20]}}
    valid_payload = payload(
        'Say "hi" \U0001f642', rules="7", entities=entities, geo=geo, new=[True, None]
    )
    truncated = [valid_payload[:end] for end in range(len(valid_payload))]
    return truncated + [
        valid_payload[:position] + character + valid_payload[position + 1 :]
        for position in range(len(valid_payload))
        for character in ["", *'"{}[],:\\ 0\n']
    ]


def parse_strict_json_object(value):
    try:
        parsed = json.loads(value)
    except ValueError:
        return {}
    return parsed if isinstance(parsed, dict) else {}


@pytest.mark.parametrize("nested", [(), ("entities", "geo", "matching_rules")])
def test_corrupted_payload_parsing_matches_strict_json_parser(spark, nested):
    values = make_corrupted_payloads()
    fields = ("id", "author_id", "created_at")
    for value, row in zip(
        values, parse_and_collect(spark, values, *fields, "text", *nested), strict=True
    ):
        assert row[:3] == tuple(
            map(parse_strict_json_object(value).get("data", {}).get, fields)
        ), value


def test_field_profile_counts_only_valid_json_objects(spark):
    values = make_corrupted_payloads()
    profile = profile_payload_fields(frame(spark, "topic_records", records(values)))
    top_level = (
        profile.filter(~profile.path.startswith("data.")).groupBy("path").sum("records")
    )
    assert dict(top_level.collect()) == Counter(
        key for value in values for key in parse_strict_json_object(value)
    )


def test_numeric_ids_are_parsed_as_strings(spark):
    value = payload(id=1234567890123456789012, author_id=-7)
    assert parse_and_collect(spark, [value], *MESSAGE_FIELDS) == [
        ("1234567890123456789012", ADVERT_TEXT, "-7", at())
    ]


def test_malformed_payload_yields_nulls_instead_of_partial_results(spark):
    assert set(parse_and_collect(spark, MALFORMED_PAYLOADS, *MESSAGE_FIELDS)) == {
        (None,) * 4
    }


def test_type_mismatch_does_not_affect_other_fields(spark):
    invalid_entities = [
        "text",
        [1],
        {"hashtags": 5},
        {"hashtags": [{"start": "x"}]},
        {"urls": [[{}]]},
    ]
    values = [
        payload(entities=entities, source="web", rules=["9"])
        for entities in invalid_entities
    ]
    for text, _, source, rules in parse_and_collect(
        spark, values, "text", "entities", "source", "matching_rules"
    ):
        assert (text, source, rules) == (ADVERT_TEXT, "web", [{"id": "9", "tag": None}])


def test_event_time_is_utc_truncated_to_seconds(spark):
    # The second timestamp falls in a daylight saving gap in the session time zone.
    timestamps = ["2025-03-27T06:00:59.999Z", "2025-03-09T02:30:00.500Z"]
    event_times = parse_and_collect(
        spark, [payload(created=ts) for ts in timestamps], "event_time"
    )
    assert event_times == [(at(seconds=59),), (at(days=-18, hours=-3.5),)]


def test_invalid_timestamps_yield_null_event_time(spark):
    values = [payload(created=ts) for ts in INVALID_TIMESTAMPS]
    assert set(parse_and_collect(spark, values, "event_time", "text")) == {
        (None, ADVERT_TEXT)
    }


def test_encoded_payload_is_single_line_and_round_trips(spark):
    rows = [
        make_post(i, text, None, at(microseconds=1999)) for i, text in enumerate(TEXTS)
    ]
    posts = frame(spark, "posts", rows)
    value = encode_payload(
        posts.post_id, posts.text, posts.author_id, posts.created_at, F.lit(["Rule 1"])
    )
    fields = ("id", "text", "author_id", "created_at")
    parsed = parse_values(
        posts.select("post_id", value.alias("value")), *fields, "matching_rules"
    )

    assert parsed.filter(parsed.value.rlike("[\r\n]")).isEmpty()
    assert collect_sorted_rows(
        parsed.select("post_id", *fields, "matching_rules.tag")
    ) == [
        (i, str(i), text, None, "2025-03-27T06:00:00.001Z", ["Rule 1"])
        for i, text in enumerate(TEXTS)
    ]
