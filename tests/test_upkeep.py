"""Tests for jobs on stored outputs: recovery, purge, compaction, export and score tuning."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from advertide.functions.scores import ScoreSettings
from advertide.learning.score_tuning import score_tuning_job
from advertide.plans.scores.archive import confidence_score
from advertide.plans.storage.corrections import (
    StoredOutputs,
    purge_authors,
    quarantine_recovery_job,
    recover_undated_messages,
)
from advertide.plans.storage.detail import detail_enriched
from advertide.settings import read_settings
from advertide.streaming.analysis import stream_detail_append
from advertide.streaming.compaction import compact
from tests.builders import at, frame, label, payload, make_post, records, write_tables
from tests.comparison import assert_same_rows


def build_stored_outputs(
    spark, output_dir: Path, topic_records: list[dict]
) -> StoredOutputs:
    outputs = StoredOutputs(spark, str(output_dir))
    outputs.rebuild(frame(spark, "topic_records", topic_records))
    return outputs


def assert_same_outputs(actual: StoredOutputs, expected: StoredOutputs) -> None:
    assert_same_rows(
        actual.messages.read().drop("value"), expected.messages.read().drop("value")
    )
    for name, counter in actual.counters.items():
        assert_same_rows(counter.read(), expected.counters[name].read())


def test_recovery_matches_outputs_built_from_valid_timestamps(spark, tmp_path):
    expected_times = {
        "2025-03-27T06:00:00.000Z": at(),
        "2025-03-27 06:00:07": at(seconds=7),
        "2025-03-27T00:30:09.987654-05:30": at(seconds=9),
        "2025-03-27T01:00:00+02:00": at(hours=-7),
        "1743055260": at(1),
        "2025-02-30T06:00:00Z": at(9),
        "2025-03-27t06:00:00": at(9),
        None: at(9),
    }

    def build_records(timestamps, null_id_timestamp):
        edge_cases = [
            "not json",
            payload(None, None),
            payload(created=null_id_timestamp, id=None),
        ]
        return records(
            [*(payload(created=ts) for ts in timestamps), *edge_cases],
            at(9, seconds=0.5),
        )

    outputs = build_stored_outputs(
        spark, tmp_path / "recovered", build_records(expected_times, None)
    )
    basis_counts = Counter(
        row.basis for row in recover_undated_messages(outputs).collect()
    )
    assert basis_counts == {"iso": 3, "epoch": 1, "arrival": 4}
    assert recover_undated_messages(outputs).isEmpty()
    expected = build_stored_outputs(
        spark, tmp_path / "sound", build_records(expected_times.values(), at(9))
    )
    assert_same_outputs(outputs, expected)


def test_rerun_does_not_duplicate_message_recovered_to_new_date_partition(
    spark, tmp_path
):
    topic_records = records(
        [payload(), payload(created="2024-01-01 00:00:00"), payload(created=None)]
    )
    data_dir = write_tables(tmp_path / "data", topic_records=topic_records)
    output_dir = str(tmp_path / "out")
    first_result = quarantine_recovery_job(spark, data_dir, output_dir).toArrow()
    assert_same_rows(quarantine_recovery_job(spark, data_dir, output_dir), first_result)
    assert StoredOutputs(spark, output_dir).messages.read().count() == len(
        topic_records
    )


def test_purge_erases_author_data_from_files_written_by_same_run(spark, tmp_path):
    retained = [payload(author_id=author_id) for author_id in ("1", "07", None)] + [
        payload(created=at(days=2))
    ]
    to_purge = [
        payload("erase me", ts, author_id="7") for ts in (at(), at(days=1), None)
    ]
    topic_records = records([*retained, *to_purge, payload(None, author_id=7)])
    outputs = build_stored_outputs(spark, tmp_path / "all", topic_records)
    unaffected_dirs = outputs.messages.folders([at(days=2).date()])
    authors_df = frame(spark, "author_id long", [(7,), (7,), (None,)])

    assert not purge_authors(outputs, authors_df).isEmpty()
    assert purge_authors(outputs, authors_df).isEmpty()
    assert_same_outputs(
        outputs, build_stored_outputs(spark, tmp_path / "rest", records(retained))
    )
    assert outputs.messages.folders([at(days=2).date()]) == unaffected_dirs
    tables = [pq.ParquetFile(path).read() for path in tmp_path.rglob("*.parquet")]
    assert not any("erase me" in str(table.to_pylist()) for table in tables)


def test_purge_lists_earlier_run_files_as_superseded_without_deleting_them(
    spark, tmp_path
):
    build_stored_outputs(spark, tmp_path, records([payload()]))
    original_files = set(tmp_path.rglob("*.parquet"))
    reopened = StoredOutputs(spark, str(tmp_path))
    purge_authors(reopened, frame(spark, "author_id long", [(1,)]))
    assert (
        reopened.messages.read().isEmpty()
        and len(reopened.messages.superseded_folders()) == 1
    )
    assert original_files <= set(tmp_path.rglob("*.parquet"))


def test_scoring_jobs_and_settings_files_use_tuned_score_parameters(spark, tmp_path):
    # Among training posts, 2 of 5 with only an intent term are adverts, versus 3 of 4 with one topic too.
    examples = {post_id: ("hiring", post_id < 3) for post_id in (1, 2, 3, 4, 6)}
    examples |= {
        post_id: ("hiring java", post_id not in (11, 15, 20))
        for post_id in (11, 12, 13, 14, 15, 20)
    }
    data_dir = write_tables(
        tmp_path / "data",
        posts=[make_post(post_id, text) for post_id, (text, _) in examples.items()],
        post_labels=[
            label(post_id, is_advert) for post_id, (_, is_advert) in examples.items()
        ],
        topic_records=records([payload("hiring"), payload("hiring java")]),
    )
    best_params = (
        score_tuning_job(spark, data_dir, str(tmp_path)).filter("chosen").collect()
    )
    assert [(row.base_pct, row.bonus_pct) for row in best_params] == [(40, 30)]
    assert best_params[0].test_loss == pytest.approx(0.49)

    for scoring_job in (confidence_score, detail_enriched, stream_detail_append):
        scored_rows = scoring_job(spark, data_dir, score_from=str(tmp_path)).collect()
        assert sorted({row.confidence for row in scored_rows}) == pytest.approx(
            [0.4, 0.7]
        )

    score_toml = (tmp_path / "score_settings" / "000000.toml").read_text()
    settings_path = tmp_path / "live.toml"
    settings_path.write_text(
        f'checkpoints = "c"\ntopic.folder = "t"\n[analysis]\nstore = "s"\n{score_toml}'
    )
    assert read_settings(str(settings_path)).stages[0].score == ScoreSettings(0.4, 0.3)
