"""Tests for the database sink (using in-memory Derby) and the Kafka source and sink schemas."""

import uuid
from dataclasses import replace

import pytest
from advertide.sources.topics import KafkaTopic, from_kafka_columns, to_kafka_columns
from advertide.streaming.publishing import lines_to_records, classify_lines
from tests.builders import at, frame, payload
from tests.comparison import collect_sorted_rows

SCHEMA = "start timestamp, keyword string, count bigint"

# The first two timestamps share a local time in the session time zone: DST ends between them.
ROWS = [
    (at(days=220, hours=-2), "", 1),
    (at(days=220, hours=-1), "ci/cd", 2),
    (at(days=221), None, 3),
]


def test_converts_kafka_rows_to_topic_records(spark):
    kafka_df = frame(
        spark,
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int",
        [(b"k", b"v", "job-posts", 3, 17, at(), 1)],
    )
    assert (
        from_kafka_columns(kafka_df).schema == frame(spark, "topic_records", []).schema
    )
    assert collect_sorted_rows(from_kafka_columns(kafka_df)) == [
        (17, 3, "job-posts", b"k", b"v", at(), 1)
    ]


@pytest.mark.parametrize("key, sent_key", [("fixed", b"fixed"), (None, b"42")])
def test_kafka_key_and_value_are_encoded_as_bytes(spark, key, sent_key):
    line = payload(id=42).encode()
    lines_df = classify_lines(
        frame(spark, "feed_lines", [(1, 1, at(), line), (2, 1, at(), b"")])
    )
    kafka_df = to_kafka_columns(lines_to_records(lines_df, "adverts", key))
    assert (kafka_df.columns, collect_sorted_rows(kafka_df)) == (
        ["topic", "key", "value"],
        [("adverts", sent_key, line)],
    )


def test_kafka_options_are_forwarded_to_connector():
    topic = KafkaTopic("broker.example:9092", options={"minPartitions": "64"})
    assert topic.connector_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "minPartitions": "64",
    }
