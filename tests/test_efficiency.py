"""Physical plan checks that catch performance regressions even when results stay correct."""

import re
from types import SimpleNamespace

import pytest

from advertide.catalog import get_all_jobs
from advertide.operators.posts import deduplicate_post_texts
from advertide.session import session_settings
from advertide.sources.tables import read_posts
from advertide.streaming.publishing import rule_select_publish
from advertide.streaming.upserts import CurrentMessages, build_message_versions
from advertide.workspace import resolve_job_folder, get_shared_root
from tests.builders import frame, payload, records
from tests.comparison import assert_same_rows, get_query_plan

# The JVM interprets larger methods instead of JIT-compiling them, which is several times slower.
MAX_JIT_METHOD_BYTES = 8000

SINGLE_PASS_JOBS = [
    "window_total_count",
    "window_high_confidence_count",
    "window_keyword_count",
    "counter_rollup",
    "top_keywords_hourly",
    "confidence_score",
    "confidence_by_source_and_lang",
    "rule_filter",
    "rule_term_contribution",
    "substring_hit_audit",
    "keyword_demand_trend",
    "listing_lifetimes",
    "link_host_health",
]


@pytest.fixture
def planned(spark, sample_dir):
    full_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with session_settings(spark, full_plan_conf):
        yield lambda name, mode="simple": get_query_plan(
            get_all_jobs()[name](spark, sample_dir), mode
        )


@pytest.mark.parametrize("name", SINGLE_PASS_JOBS)
def test_job_scans_input_once_with_jit_compilable_code(planned, name):
    plan = planned(name)
    assert plan.count("FileScan") == 1
    assert not re.search("Python|MapInArrow|Cartesian|NestedLoop|SinglePartition", plan)
    method_sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", planned(name, "codegen"))
    assert method_sizes and all(
        0 < int(size) <= MAX_JIT_METHOD_BYTES for size in method_sizes
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_total_count_shuffles_once_at_every_scale_factor(spark, samples, size):
    plan = get_query_plan(
        get_all_jobs()["window_total_count"](spark, f"{samples}/{size}")
    )
    assert plan.count("Exchange") == 1


def test_total_count_does_not_parse_or_score_text(planned):
    plan = planned("window_total_count")
    assert "ReadSchema: struct<msg_value:binary>" in plan
    assert "lower(" not in plan and "StructField(text" not in plan


def test_rule_filter_pushes_down_language_predicate(planned):
    assert re.search(
        r"PushedFilters: \[[^]]*EqualTo\(lang,en\)", planned("rule_filter")
    )


@pytest.mark.parametrize(
    "name", ["listing_lifetimes", "link_host_health", "approx_heavy_hashtags"]
)
def test_unused_nested_columns_are_pruned(planned, name):
    assert not re.search("ReadSchema: .*(images|title|start_pos|geo)", planned(name))


def test_rescoring_scans_once_without_shuffles_or_joins(planned):
    plan = planned("rescore_after_term_change")
    assert plan.count("FileScan") == 1 and not re.search("Exchange|Join", plan)


def test_deduplication_shuffles_only_duplicate_post_texts(spark, sample_dir):
    posts_df = read_posts(spark, sample_dir)
    unique_plan, _, duplicate_plan = get_query_plan(
        deduplicate_post_texts(posts_df)
    ).partition("Exchange hashpartitioning")
    assert (
        "LeftAnti" in unique_plan
        and "LeftSemi" in duplicate_plan
        and "hashpartitioning" not in duplicate_plan
    )
    assert_same_rows(
        deduplicate_post_texts(posts_df),
        deduplicate_post_texts(posts_df, broadcast_bytes=0),
    )


def test_merge_writes_only_changed_rows_and_pushes_down_key_range(spark, tmp_path):
    table = CurrentMessages(spark, str(tmp_path))
    payloads = [payload(id=str(i)) for i in range(10, 60)]
    for batch in (records(payloads), records(payloads[9:10], first=50)):
        table.merge(build_message_versions(frame(spark, "topic_records", batch)))
    assert (table.read().count(), table.deltas.read().count()) == (50, 51)
    lookup_plan = get_query_plan(
        table.rows_of(frame(spark, "id string", [("30",)])), "formatted"
    )
    assert "GreaterThanOrEqual(id,30), LessThanOrEqual(id,30)" in lookup_plan

    before_compaction = table.read().toArrow()
    table.compact()
    assert_same_rows(table.deltas.read().drop("delta", "replaces"), before_compaction)


def test_publishing_from_archive_is_stateless(spark, awkward_dir, tmp_path):
    assert not rule_select_publish(spark, awkward_dir, str(tmp_path)).isEmpty()
    checkpoint_entries = {
        entry.name for entry in (tmp_path / "checkpoints" / "publish_posts").iterdir()
    }
    assert "commits" in checkpoint_entries and "state" not in checkpoint_entries


def test_job_folder_is_under_session_checkpoint_dir(spark):
    assert resolve_job_folder(spark, "any").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_raises_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
