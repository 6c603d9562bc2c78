"""Tests that stored tables stay consistent across reruns and failures without deleting files."""

from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from advertide.plans.market.advertisers import approx_keyword_authors
from advertide.plans.storage.detail import (
    daily_messages,
    detail_enriched,
    read_detail,
    rescore_after_term_change,
)
from advertide.plans.storage.entities import load_entities
from advertide.plans.storage.keyword_index import (
    get_index_table,
    keyword_index,
    read_index,
)
from advertide.plans.storage.rekey import topic_rekey
from advertide.sinks.files import BatchedTable
from tests.builders import at, frame, payload, make_post, records, write_tables
from tests.comparison import (
    assert_same_rows,
    get_query_plan,
    collect_sorted_rows,
    collect_sql_rows,
)

SCHEMA = "day date, n int"
MONDAY, TUESDAY, WEDNESDAY = (date(2025, 3, day) for day in (24, 25, 26))


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = BatchedTable(str(tmp_path / "table"))
    for batch_id in (0, 1, 1):
        table.append(frame(spark, SCHEMA, [(MONDAY, batch_id)] * 2), batch_id)
    assert [n for _, n in collect_sorted_rows(table.read(spark, SCHEMA))] == [
        0,
        0,
        1,
        1,
    ]


def test_rebuild_overwrites_only_affected_date_partitions(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    tomorrow = at(days=1)
    initial_payloads = [
        payload("kept"),
        payload("old", tomorrow),
        payload(None, tomorrow),
        "not json",
    ]
    detail_enriched(
        spark,
        write_tables(tmp_path / "first", topic_records=records(initial_payloads)),
        output_dir,
    )
    update_dir = write_tables(
        tmp_path / "second", topic_records=records([payload("new", tomorrow)])
    )
    detail_enriched(spark, update_dir, output_dir)
    detail = detail_enriched(spark, update_dir, output_dir)

    stored = collect_sorted_rows(detail.select("event_date", "text"))
    assert stored == [(at().date(), "kept"), (tomorrow.date(), "new")]
    assert all("/event_date=" in path for path in detail.inputFiles())
    quarantine = (
        daily_messages(spark, output_dir).read().filter("section = 'quarantine'")
    )
    assert collect_sorted_rows(quarantine.select("value", "reason")) == [
        ("not json", "malformed")
    ]


def test_rebuild_preserves_existing_rows_in_null_date_partition(spark, tmp_path):
    first_batch = records([payload("undated", None), "not json"])
    second_batch = records([payload(created=at(days=1)), "nor this"], first=2)
    for i, batch in enumerate([first_batch, second_batch, second_batch]):
        input_dir = write_tables(tmp_path / str(i), topic_records=batch)
        detail_enriched(spark, input_dir, str(tmp_path))
    undated = (
        daily_messages(spark, str(tmp_path))
        .read([None])
        .select("section", "msg_offset")
    )
    assert collect_sorted_rows(undated) == [
        ("detail", 0),
        *(("quarantine", offset) for offset in (0, 1, 3)),
    ]


def test_late_post_is_merged_into_stored_daily_author_sketch(spark, tmp_path):
    initial_posts = [make_post(i, author_id=i) for i in range(100)]
    late_posts = [make_post(100, author_id=100)]
    for i, posts in enumerate([initial_posts, late_posts, late_posts]):
        input_dir = write_tables(tmp_path / str(i), posts=posts)
        author_counts = approx_keyword_authors(spark, input_dir, str(tmp_path))
    assert collect_sorted_rows(author_counts) == [("python", at().date(), 101, 101)]


def test_rescoring_updates_only_score_columns(spark, awkward_dir, tmp_path):
    rescore_after_term_change(spark, awkward_dir, str(tmp_path))
    rescored = read_detail(daily_messages(spark, str(tmp_path)))

    score_columns = ("confidence", "keywords")
    assert_same_rows(
        rescored.drop(*score_columns),
        detail_enriched(spark, awkward_dir).drop(*score_columns),
    )
    assert collect_sorted_rows(
        rescored.filter(rescored.text.endswith("vacancy")).select(*score_columns)
    ) == [(pytest.approx(0.6), "vacancy,c++")]


def test_keyword_lookup_uses_partition_pruning(spark, awkward_dir, tmp_path):
    all_entries = collect_sorted_rows(keyword_index(spark, awkward_dir, str(tmp_path)))
    for keyword in ("ci/cd", ".net", "#job", "data science", ""):
        entries = read_index(get_index_table(spark, str(tmp_path)), keyword)
        assert (
            collect_sorted_rows(entries)
            == [row for row in all_entries if row[2] == keyword]
            != []
        )
        assert "PartitionFilters: []" not in get_query_plan(entries)


def test_entity_child_rows_preserve_fields_and_positions(spark, tmp_path):
    entities = {
        "hashtags": [{"start": 0, "end": 4, "tag": "Job"}] * 2,
        "urls": [
            {"status": 404},
            {"title": "Two", "images": [{"width": 1}, {"width": 2}]},
        ],
    }
    topic_records = frame(
        spark,
        "topic_records",
        records([payload(entities=entities, rules="8")], first=5),
    )
    load_entities(topic_records, str(tmp_path))
    tables = load_entities(topic_records, str(tmp_path))

    urls = tables["urls"].select("url_no", "status", "title")
    images = tables["images"].select("url_no", "image_no", "width")
    assert collect_sorted_rows(tables["hashtags"]) == [
        (0, 5, 0, 0, 4, "Job"),
        (0, 5, 1, 0, 4, "Job"),
    ]
    assert collect_sorted_rows(urls) == [(0, 404, None), (1, None, "Two")]
    assert collect_sorted_rows(images) == [(1, 0, 1), (1, 1, 2)]
    assert collect_sorted_rows(tables["rules"]) == [(0, 5, 0, "8", None)]


def test_rekeying_preserves_all_records_and_arrival_order(spark, data_dir):
    rows = topic_rekey(spark, data_dir).collect()
    rows_by_source_offset = {(row.msg_partition, row.msg_offset): row for row in rows}
    source_records = collect_sql_rows(
        "SELECT sent_at, msg_partition, msg_offset, id, value FROM records", data_dir
    )
    assert len(rows) == len(source_records)

    partition_sizes = defaultdict(int)
    partition_by_key = {}
    for _, partition, offset, key, value in source_records:
        row = rows_by_source_offset[partition, offset]
        assert (row.key, row.value, row.new_offset) == (
            key,
            value,
            partition_sizes[row.new_partition],
        )
        assert (
            key is None
            or partition_by_key.setdefault(key, row.new_partition) == row.new_partition
        )
        partition_sizes[row.new_partition] += 1
    assert partition_sizes.keys() <= set(range(16))
    assert (
        len(partition_by_key) < 1000
        or max(partition_sizes.values()) < 2 * len(rows) / 16
    )
