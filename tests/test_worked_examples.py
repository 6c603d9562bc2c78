"""Tests for the more complex reports, using small inputs and hand-computed expected results."""

import pytest

from advertide.catalog import get_all_jobs
from tests.builders import at, payload, make_post, records, write_tables
from tests.comparison import collect_sorted_rows


@pytest.fixture
def result(spark, tmp_path):
    return lambda job_name, **tables: collect_sorted_rows(
        get_all_jobs()[job_name](spark, write_tables(tmp_path, **tables))
    )


# Rows are (connection, collector, opened, closed, status). Connection 2's interval is contained
# in connection 1's, and connection 5 crashed after its last line.
CONNECTIONS = [
    (1, 1, at(0), at(10), 200),
    (2, 1, at(2), at(4), 200),
    (3, 1, at(10), at(10), 429),
    (4, 1, at(12), at(12), 503),
    (5, 1, at(20), None, 200),
    (6, 1, at(30), at(31), 200),
    (7, 1, at(31), at(32), 200),
    (8, 2, at(15), at(16), None),
]
FEED_LINES = [
    (1, 5, at(20), b"{}"),
    (2, 5, at(21), b""),
    (3, 5, at(24.5), None),
    (4, 99, at(26), b""),
]


def test_outages_are_gaps_between_merged_connection_intervals(result):
    assert result(
        "feed_outages", feed_connections=CONNECTIONS, feed_lines=FEED_LINES
    ) == [
        (1, at(10), at(20), 2, 1),
        (1, at(24.5), at(30), 0, 0),
    ]


def test_connection_health_checks_reconnect_backoff_by_status(result):
    assert result(
        "connection_health", feed_connections=CONNECTIONS, feed_lines=FEED_LINES
    ) == [
        (1, 0, 0, None, 5, -480.0, True),
        (2, 0, 0, None, 5, 360.0, False),
        (3, 0, 0, None, 300, 120.0, True),
        (4, 0, 0, None, 20, 480.0, False),
        (5, 1, 1, 210.0, 5, None, None),
        (6, 0, 0, None, 5, 0.0, True),
        (7, 0, 0, None, 5, None, None),
        (8, 0, 0, None, 5, None, None),
    ]


def test_author_profile_interpolates_median_gap_and_picks_first_tied_topic(result):
    posts = [
        *[make_post(1, "hiring python")] * 2,
        make_post(2, "java"),
        make_post(3, "RT @other: hiring java", created_at=at(seconds=10)),
        make_post(4, None, created_at=at(seconds=41)),
        make_post(5, "hello", created_at=at(days=1)),
        make_post(6, "python", created_at=None),
        make_post(7, "hello", author_id=2, created_at=None),
        make_post(8, author_id=None),
    ]
    assert result("author_profiles", posts=posts) == [
        (1, 6, 2, 1, "java", at(), at(days=1), 2, 20.5),
        (2, 1, 0, 0, None, None, None, 0, None),
    ]


def test_longer_watermark_delays_drop_fewer_records(result):
    first_batch = records([payload(created=at(20)), payload(created=at(-99))], at(20))
    texts = {
        20: "hiring java",
        19: "hiring java",
        18.5: "hello",
        18: "hello",
        4: "hiring java",
    }
    late_payloads = [payload(text, at(minute)) for minute, text in texts.items()]
    topic_records = first_batch + records(
        [*late_payloads, payload(created=None)], at(20, seconds=5), first=2
    )
    assert result("late_loss_by_delay", topic_records=topic_records) == [
        (0, 7, 4, 2, 3),
        (1, 7, 3, 1, 2),
        (5, 7, 1, 1, 1),
        (15, 7, 1, 1, 1),
        (60, 7, 0, 0, 0),
        (1440, 7, 0, 0, 0),
    ]


def test_keyword_bundles_require_min_support_of_five_adverts(result):
    texts = (
        ["hiring aws java spark"] * 5
        + ["hiring java spark"]
        + ["hiring java linux"] * 4
    )
    posts = [
        make_post(post_id, text) for post_id, text in enumerate([*texts, "java linux"])
    ]
    assert result("keyword_bundles", posts=[*posts, posts[6]]) == [
        ("aws,java", 2, 5, 0.5),
        ("aws,java,spark", 3, 5, 0.5),
        ("aws,spark", 2, 5, 0.5),
        ("java,spark", 2, 6, 0.6),
    ]


def test_keyword_spike_must_exceed_three_times_trailing_hour_mean(result):
    counts = {0: 10, 60: 5, 70: 5, 80: 4, 200: 9}
    mentions = [
        payload("java", at(minute)) for minute, n in counts.items() for _ in range(n)
    ]
    assert result("stream_keyword_spikes", topic_records=records(mentions)) == [
        (at(0), at(10), "java", 10, 0),
        (at(70), at(80), "java", 5, 5),
    ]
