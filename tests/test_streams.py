"""Tests for streaming restarts, state retention and eviction, and failure handling."""

import threading
import time
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from advertide.catalog import get_all_jobs
from advertide.functions.terms import TermLists
from advertide.operators.counters import WindowConfig, total_counter
from advertide.sinks import ConsoleSink, ForeachBatchSink
from advertide.sinks.files import BatchedTable, ParquetTable
from advertide.sinks.reports import read_report
from advertide.sources.deliveries import split_into_daily_deliveries
from advertide.sources.tables import read_table, stream_table
from advertide.sources.topics import get_retained_topic, stream_records
from advertide.statements import load_library_statements
from advertide.streaming.analysis import Analysis, AnalysisFolder, message_analysis_job
from advertide.streaming.captures import count_daily_line_outcomes, load_captures
from advertide.streaming.counts import (
    distinct_message_counts,
    count_keywords_per_minute,
    stream_high_append,
    stream_total_append,
    count_records_per_minute,
)
from advertide.streaming.lateness import (
    counter_repair,
    stream_late_data,
    get_total_counter_table,
)
from advertide.streaming.listings import start_listing_alerts
from advertide.streaming.publishing import create_folder_publisher
from advertide.streaming.reposts import (
    STREAM_JOIN_SETTINGS,
    REPOST_SALT_BUCKETS,
    repost_pairs,
    stream_repost_pairs,
)
from advertide.streaming.runner import StreamJob, create_backlog_job, drain_to_table
from advertide.streaming.stalls import (
    STALL_SCHEMA,
    create_live_clock,
    start_stall_alerts,
    stream_feed_stalls,
)
from advertide.streaming.upserts import (
    CurrentMessages,
    get_keyword_counter_table,
    merge_keyword_counts,
    build_message_versions,
    stream_counter_upsert,
    extract_record_keywords,
)
from tests.builders import (
    add_rows,
    at,
    frame,
    payload,
    make_post,
    records,
    write_tables,
)
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows

STATEMENTS = load_library_statements()

VACANCY = "Hiring a Python developer"
JOB_LINKS = ["https://jobs.example/1"]


def message(minutes, **members):
    entities = {"hashtags": [{"tag": "job"}]}
    return payload(
        VACANCY, at(minutes), ["1"], id=str(minutes), entities=entities, **members
    )


def feed(payloads, first=0):
    """Build feed lines for a single connection, with increasing gaps between arrivals."""
    numbered = enumerate(payloads, first)
    return [(i, 1, at(seconds=i**2 * 3.5), value.encode()) for i, value in numbered]


# The second run adds to the window, burst, id, link and pair state left open by the first.
_FIRST_RUN_MESSAGES = [message(minutes) for minutes in (0, 50, 70, 70.1, 70.2)] + [
    "not json"
]
_SECOND_RUN_MESSAGES = [message(minutes) for minutes in (70.2, 70.3, 72, 200)]
INPUTS_BEFORE_RESTART = {
    "topic_records": records(_FIRST_RUN_MESSAGES),
    "feed_lines": feed(_FIRST_RUN_MESSAGES),
    "posts": [
        make_post(1, VACANCY, links=JOB_LINKS),
        make_post(2, f"RT @one: {VACANCY}", created_at=at(20)),
    ],
    "committed_rules": [(1, 7, "hiring")],
}
INPUTS_AFTER_RESTART = {
    "topic_records": records(_SECOND_RUN_MESSAGES, first=100),
    "feed_lines": feed(_SECOND_RUN_MESSAGES, first=len(_FIRST_RUN_MESSAGES)),
    "posts": [
        *INPUTS_BEFORE_RESTART["posts"],
        make_post(3, VACANCY, created_at=at(10), links=JOB_LINKS),
        make_post(4, f"RT @one: {VACANCY}", created_at=at(65)),
        make_post(5, VACANCY, created_at=at(hours=23), links=JOB_LINKS),
        make_post(6, VACANCY, created_at=at(hours=48), links=JOB_LINKS),
    ],
}


def count_state_rows(query):
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_late_record_for_finalized_window_is_dropped_and_logged(
    spark, tmp_path, caplog
):
    caplog.set_level("INFO", "advertide")
    data_dir = write_tables(
        tmp_path / "data", topic_records=records([message(0), message(2)])
    )
    stream_total_append(spark, data_dir, str(tmp_path / "out"))
    add_rows(
        data_dir,
        "topic_records",
        records([message(0.5), message(1), message(9)], first=2),
    )
    counts_df = stream_total_append(spark, data_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(counts_df.drop("end")) == [
        (at(0), 1),
        (at(1), 1),
        (at(2), 1),
    ]
    assert caplog.text.count("1 dropped as late") == 1
    assert "watermark 2025-03-27T06:08:00.000," in caplog.text


@pytest.mark.parametrize("length", ["17 minutes", "1 week", "1 hour 1.5 seconds"])
def test_windows_of_any_length_are_aligned_to_the_epoch(spark, length):
    events_df = frame(spark, "event_time timestamp", [(at(),), (at(days=-30_000),)])
    expected_df = events_df.select(F.window("event_time", length)).select(
        "window.*", F.lit(1)
    )
    assert_same_rows(total_counter(events_df, WindowConfig(length)), expected_df)


def test_only_likely_adverts_advance_high_counter_watermark(spark, tmp_path):
    topic_records = records([message(0), message(2), payload("hello", at(30))])
    counts_df = stream_high_append(
        spark, write_tables(tmp_path, topic_records=topic_records)
    )
    assert collect_sorted_rows(counts_df) == [(at(0), at(1), 1)]


def test_expired_state_is_evicted(spark, tmp_path):
    posts = [
        make_post(
            day, VACANCY, created_at=at(days=day), links=[f"https://jobs.example/{day}"]
        )
        for day in range(0, 150, 3)
    ]
    topic_records = records(message(minutes) for minutes in range(0, 500, 10))
    data_dir = write_tables(tmp_path / "data", topic_records=topic_records, posts=posts)
    streams = {
        "keywords": count_keywords_per_minute(stream_records(spark, data_dir)),
        "distinct": distinct_message_counts(stream_records(spark, data_dir)),
        "pairs": repost_pairs(stream_table(spark, data_dir, "posts")),
    }
    with create_backlog_job(spark, str(tmp_path)) as job:
        for name, df in streams.items():
            job.start(
                name, df, ParquetTable(f"{tmp_path}/{name}"), STREAM_JOIN_SETTINGS
            )
        start_listing_alerts(
            job, stream_table(spark, data_dir, "posts"), BatchedTable(f"{tmp_path}/a")
        )
    state_sizes = {name: count_state_rows(query) for name, query in job.outputs.items()}
    assert state_sizes == {
        "keywords": 3,
        "distinct": 1,
        "pairs": 1 + REPOST_SALT_BUCKETS,
        "listing_alerts": 2,
    }


def test_splitting_repost_join_inputs_preserves_results(spark, awkward_dir):
    posts_df = stream_table(spark, awkward_dir, "posts")
    pairs_df = repost_pairs(posts_df, original_parts=3, repost_parts=2)
    output_df = drain_to_table(pairs_df, "pairs", None, STREAM_JOIN_SETTINGS)
    assert_matches_sql(output_df, STATEMENTS["stream_repost_pairs"], awkward_dir)


def test_repost_join_spreads_hot_key_across_state_partitions(spark, tmp_path):
    posts = [
        make_post(0, VACANCY),
        *(make_post(i, f"RT @one: {VACANCY}") for i in range(1, 200)),
    ]
    pairs_df = stream_repost_pairs(spark, write_tables(tmp_path, posts=posts))
    rows_per_task = [
        row["count"] for row in pairs_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_task) == 199 and len(rows_per_task) > 1


def test_batch_replay_is_idempotent_and_preserves_state(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", topic_records=records([message(0), message(5)])
    )
    table = BatchedTable(f"{tmp_path}/counts")
    counts_df = count_records_per_minute(stream_records(spark, data_dir))

    def write_and_fail(batch_df, batch_id):
        table.append(batch_df, batch_id)
        if batch_id == 1:
            raise OSError("made-up failure before the checkpoint")

    with pytest.raises(StreamingQueryException), create_backlog_job(
        spark, str(tmp_path)
    ) as job:
        job.start("total", counts_df, ForeachBatchSink(write_and_fail))
    add_rows(data_dir, "topic_records", records([message(5), message(9)], first=2))
    with create_backlog_job(spark, str(tmp_path)) as job:
        job.start("total", counts_df, table)
    assert collect_sorted_rows(table.read(spark, counts_df.schema).drop("end")) == [
        (at(0), 1),
        (at(5), 2),
    ]


@pytest.mark.parametrize("counters_read_topic", [False, True])
def test_live_analysis_processes_new_records_and_stops_when_any_query_stops(
    spark, tmp_path, counters_read_topic
):
    data_dir = write_tables(tmp_path / "data")
    tables = AnalysisFolder(spark, str(tmp_path))
    analysis = Analysis(
        get_retained_topic(data_dir),
        tables.store,
        tables.counters,
        terms=TermLists(("wanted",), ("nurse",)),
        windows=WindowConfig("10 minutes", "0 seconds"),
        counters_read_topic=counters_read_topic,
    )
    with StreamJob(
        spark, f"{tmp_path}/checkpoints", live=True, interval="0.2 seconds"
    ) as job:
        analysis.start(job)
        job.catch_up()
        adverts = [payload("Nurse wanted", at(minutes)) for minutes in (1, 9, 10)]
        add_rows(
            data_dir, "topic_records", records([*adverts, payload(None), "not json"])
        )
        job.catch_up()
        threading.Timer(0.5, job.outputs["high"].stop).start()

    assert not any(query.isActive for query in job.outputs.values())
    assert collect_sorted_rows(
        tables.counter_rows().select("output", "end", "keyword", "count")
    ) == [
        ("high", at(10), None, 2),
        ("keyword", at(10), "nurse", 2),
        ("keyword", at(10), "wanted", 2),
        ("total", at(10), None, 3),
    ]
    assert tables.store.quarantine(spark).count() == 2


def test_query_failure_stops_other_queries_and_propagates(spark, awkward_dir, tmp_path):
    def fail_batch(batch_df, batch_id):
        raise OSError("made-up outage")

    original_conf = dict(spark.conf.getAll)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        with StreamJob(spark, str(tmp_path), live=True, state_partitions=3) as job:
            job.start(
                "sound", stream_records(spark, awkward_dir), ConsoleSink(rows_shown=1)
            )
            job.start(
                "failing",
                stream_records(spark, awkward_dir),
                ForeachBatchSink(fail_batch),
            )
    assert not spark.streams.active
    assert spark.conf.getAll == original_conf


def test_every_feed_line_is_published_dropped_or_quarantined(
    spark, awkward_dir, tmp_path
):
    publisher = create_folder_publisher(awkward_dir, str(tmp_path))
    with create_backlog_job(spark, str(tmp_path)) as job:
        publisher.start(job)

    received = read_table(spark, awkward_dir, "feed_lines").collect()
    line_counts = Counter(row.line_bytes for row in received)
    dropped = line_counts.pop(None) + line_counts.pop(b"")
    published = [row.msg_value for row in publisher.topic.read(spark).collect()]
    quarantined = [
        row.line_bytes
        for row in spark.read.parquet(f"{tmp_path}/undecodable").collect()
    ]
    assert Counter(published + quarantined) == line_counts
    metrics = job.outputs["publish"].lastProgress.observedMetrics["lines"]
    assert metrics.asDict() == {
        "payload": len(published),
        "dropped": dropped,
        "undecodable": 5,
    }


def test_no_capture_file_is_loaded_twice(spark, tmp_path):
    partition_dir = tmp_path / "captures" / "capture_date=2025-03-27"
    partition_dir.mkdir(parents=True)
    (partition_dir / "first.txt").write_text(
        f"{payload()}\n\n \n{payload('hello', None)}\n"
    )
    load_captures(spark, str(partition_dir.parent), str(tmp_path))
    (partition_dir / "second.txt").write_text(f"\r\n{payload()}\r\nnot json")
    store = load_captures(spark, str(partition_dir.parent), str(tmp_path))

    assert collect_sorted_rows(count_daily_line_outcomes(spark, store)) == [
        (at().date(), 7, 2, 3, 2, 2)
    ]
    rejected_df = (
        store.quarantine(spark).filter("rejected").select("capture_file", "value")
    )
    assert collect_sorted_rows(rejected_df) == [
        ("first.txt", " "),
        ("second.txt", "not json"),
    ]


@pytest.fixture
def late_dir(spark, tmp_path):
    """Write two days of input; day two has three late records for windows closed on day one."""
    first_day = records([message(0), payload(None, at(1)), message(5)])
    second_day = records(map(message, [0, 3, 3, 4, 9]), at(days=1), partition=1)
    return write_tables(tmp_path / "data", topic_records=first_day + second_day)


def test_late_records_are_reported_per_delivery(spark, late_dir, tmp_path):
    counts_df = stream_late_data(spark, late_dir, str(tmp_path))
    report_df = read_report(spark, str(tmp_path), "late_records")
    assert collect_sorted_rows(counts_df.drop("end")) == [
        (at(minute), 1) for minute in (0, 1, 4, 5)
    ]
    assert collect_sorted_rows(
        report_df.select("delivery", "records", "late_records")
    ) == [
        ("2025-03-27", 3, 0),
        ("2025-03-28", 5, 3),
    ]


def test_counter_repair_fixes_undercounts_once_and_never_decrements(
    spark, late_dir, tmp_path
):
    initial_mismatches = collect_sorted_rows(
        counter_repair(spark, late_dir, str(tmp_path)).drop("end")
    )
    remaining_mismatches = collect_sorted_rows(
        counter_repair(spark, late_dir, str(tmp_path)).drop("end")
    )
    stored_df = (
        get_total_counter_table(spark, str(tmp_path)).read().select("start", "count")
    )

    assert initial_mismatches == [(at(0), 1, 2), (at(1), 1, 0), (at(3), 0, 2)]
    assert remaining_mismatches == [(at(1), 1, 0)]
    assert collect_sorted_rows(stored_df) == [
        (at(0), 2),
        (at(1), 1),
        (at(3), 2),
        (at(4), 1),
        (at(5), 1),
    ]


def test_interrupted_replay_resumes_from_unfinished_delivery(spark, late_dir, tmp_path):
    keywords_df = extract_record_keywords(read_table(spark, late_dir, "topic_records"))
    assert (
        next(iter(split_into_daily_deliveries(keywords_df, str(tmp_path))))
        == "2025-03-27"
    )
    stream_counter_upsert(spark, late_dir, str(tmp_path))
    rerun_df = stream_counter_upsert(spark, late_dir, str(tmp_path))
    assert_matches_sql(rerun_df, STATEMENTS["stream_counter_upsert"], late_dir)


def test_keyword_count_merge_is_idempotent(spark, tmp_path):
    table = get_keyword_counter_table(spark, str(tmp_path))
    for start_offset in (0, 2, 0):
        delivery = records([payload("hello")] * 2, first=start_offset)
        merge_keyword_counts(
            table, extract_record_keywords(frame(spark, "topic_records", delivery))
        )
    assert collect_sorted_rows(
        table.read().select("keyword", "count", "deliveries")
    ) == [("", 4, 2)]


def test_message_upsert_is_order_independent(spark, tmp_path):
    original = records([payload("original")])
    edit = records([payload("edited", None, author_id=None)], at(days=2), first=1)

    def merge_deliveries(table_name, deliveries):
        table = CurrentMessages(spark, f"{tmp_path}/{table_name}")
        for delivery in deliveries:
            table.merge(build_message_versions(frame(spark, "topic_records", delivery)))
        return table.read()

    in_order_df = merge_deliveries("in_order", [original, edit])
    assert collect_sorted_rows(
        in_order_df.select("text", "author_id", "copies", "first_seen")
    ) == [("edited", None, 2, at())]
    assert_same_rows(merge_deliveries("mixed", [edit, original, edit]), in_order_df)


@pytest.mark.parametrize(
    "name",
    [
        "stream_late_data",
        "counter_repair",
        "stream_counter_upsert",
        "stream_detail_upsert",
    ],
)
def test_next_run_processes_day_added_after_replay(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path / "data", topic_records=records([message(0), message(5)])
    )
    get_all_jobs()[name](spark, data_dir, str(tmp_path / "out"))
    add_rows(
        data_dir, "topic_records", records(map(message, [0, 4, 9]), at(days=1), first=2)
    )
    assert_matches_sql(
        get_all_jobs()[name](spark, data_dir, str(tmp_path / "out")),
        STATEMENTS[name],
        data_dir,
    )


def test_records_are_counted_once_across_overlapping_batches(spark, tmp_path):
    day1, day2, day3 = (
        records([payload("hello")], at(days=i), first=63 + i) for i in range(3)
    )
    counter_table = get_keyword_counter_table(spark, f"{tmp_path}/counter")
    message_table = CurrentMessages(spark, f"{tmp_path}/messages")
    for batch in (day1, day2, day1 + day2, day2 + day3 + day3):
        merge_keyword_counts(
            counter_table, extract_record_keywords(frame(spark, "topic_records", batch))
        )
        message_table.merge(
            build_message_versions(frame(spark, "topic_records", batch))
        )
    assert collect_sorted_rows(counter_table.read().select("count", "deliveries")) == [
        (3, 3)
    ]
    assert collect_sorted_rows(message_table.read().select("id", "copies")) == [
        ("1", 3)
    ]
    assert len(counter_table.labels()) == len(message_table.deltas.labels()) == 3


@pytest.mark.parametrize(("closed_after", "alerts"), [(None, 1), (51, 1), (50, 0)])
def test_single_idle_connection_alerts_once_unless_closed_within_timeout(
    spark, tmp_path, closed_after, alerts
):
    connection = {
        "connection_id": 1,
        "closed_at": closed_after and at(seconds=closed_after),
    }
    lines = [(1, 1, at(), b""), (2, 1, at(seconds=10), b"")]
    data_dir = write_tables(
        tmp_path / "data", feed_lines=lines, feed_connections=[connection]
    )
    for _ in range(2):
        alert_rows = collect_sorted_rows(
            stream_feed_stalls(spark, data_dir, str(tmp_path / "out"))
        )
        assert alert_rows == [(1, at(), at(seconds=10), 2)] * alerts


def test_live_clock_triggers_stall_alert_without_new_lines(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", feed_lines=[(1, 1, at(), b"")])
    table = BatchedTable(f"{tmp_path}/alerts")
    deadline = time.monotonic() + 60
    with StreamJob(
        spark, f"{tmp_path}/checkpoints", live=True, interval="0.5 seconds"
    ) as job:
        start_stall_alerts(job, data_dir, create_live_clock(spark), table)
        while table.read(spark, STALL_SCHEMA).isEmpty() and time.monotonic() < deadline:
            time.sleep(0.3)
        job.stop()
    assert collect_sorted_rows(table.read(spark, STALL_SCHEMA)) == [(1, at(), at(), 1)]


def test_live_job_trigger_interval_defaults_to_five_seconds(spark, empty_dir, tmp_path):
    with StreamJob(spark, str(tmp_path), live=True) as job:
        query = job.start("console", stream_records(spark, empty_dir), ConsoleSink())
        job.stop()
    assert query._jsq.streamingQuery().trigger().intervalMs() == 5000


def test_all_counters_drop_late_records_and_restore_state_after_restart(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data", topic_records=records(map(message, [0, 2]))
    )
    message_analysis_job(spark, data_dir, str(tmp_path / "out"))
    add_rows(data_dir, "topic_records", records(map(message, [0.5, 2.5, 9]), first=2))
    output_df = message_analysis_job(spark, data_dir, str(tmp_path / "out"))
    stored_rows = collect_sorted_rows(
        output_df.filter("keyword IS NULL OR keyword = 'python'").drop("keyword")
    )
    closed_windows = [(at(0), 1), (at(2), 2)]
    assert stored_rows == [
        *[("detail", at(0), 2), ("detail", at(2), 2), ("detail", at(9), 1)],
        *(
            (name, *row)
            for name in ("high", "keyword", "total")
            for row in closed_windows
        ),
    ]
