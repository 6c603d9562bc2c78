"""Tests for the CLI and its settings files."""

import uuid
from pathlib import Path

import pytest

from advertide import cli
from advertide.catalog import get_all_jobs
from advertide.settings import SettingsError, read_settings
from advertide.sources.topics import KafkaTopic
from advertide.statements import load_library_statements
from advertide.streaming.monitors import MONITORS
from advertide.streaming.upserts import CurrentMessages
from tests.builders import payload
from tests.comparison import assert_matches_sql, collect_sorted_rows, collect_sql_rows

EXAMPLES = Path(__file__).parents[1] / "examples"

MINIMAL_CONFIG = 'checkpoints = "c"\n[topic]\nfolder = "t"\n'
ANALYSIS_CONFIG = MINIMAL_CONFIG + '[analysis]\nstore = "s"\n'


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda conf: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert {line[0] for line in lines if len(line) == 2} == set(get_all_jobs())


def test_run_saves_job_result(spark, command, awkward_dir, tmp_path):
    command("run", "rule_filter", "--data", awkward_dir, "--save", tmp_path / "result")
    saved_df = spark.read.parquet(f"{tmp_path}/result")
    assert_matches_sql(saved_df, load_library_statements()["rule_filter"], awkward_dir)


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["nothing"], "no job named"),
        (["rule_filter", "--out", "somewhere"], "does not take out_dir"),
        (["rule_filter", "--conf", "lonely"], "NAME=VALUE"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments, "--data", "tables"])
    assert complaint in capsys.readouterr().err


def test_load_captures_prints_daily_summary(command, capsys, tmp_path):
    partition_dir = tmp_path / "captures" / "capture_date=2025-03-27"
    partition_dir.mkdir(parents=True)
    (partition_dir / "lines.txt").write_text(f"{payload()}\n\n")
    command("load-captures", partition_dir.parent, "--out", tmp_path / "out")
    assert "|2025-03-27|2|1|1|0|1|" in capsys.readouterr().out.replace(" ", "")


def test_folder_example_runs_end_to_end(
    spark, command, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setenv("DATA", awkward_dir)
    monkeypatch.setenv("OUT", str(tmp_path))
    command("stream", EXAMPLES / "folders.toml", "--backlog")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/keyword_counter")
    ) == collect_sql_rows(
        """SELECT start, "end", keyword, count FROM all_counters
        WHERE kind = 'feed' AND counter = 'keyword' AND is_closed""",
        awkward_dir,
    )
    messages_df = CurrentMessages(spark, f"{tmp_path}/current_messages").read()
    assert collect_sorted_rows(messages_df.select("id", "copies")) == collect_sql_rows(
        "SELECT id, count(*) FROM lines WHERE id IS NOT NULL AND text IS NOT NULL GROUP BY id",
        awkward_dir,
    )


def test_stream_writes_all_four_outputs_to_database(
    spark, command, awkward_dir, tmp_path
):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    outputs = ("detail", "total", "high", "keyword")
    (tmp_path / "job.toml").write_text(f"""
        checkpoints = "{tmp_path}/checkpoints"
        topic.folder = "{awkward_dir}/topic_records.parquet"
        database = {{ url = "{url}", zoned_timestamps = false }}
        analysis.store = "{tmp_path}/messages"
        analysis.outputs = {{ {", ".join(f"{name}.table = 'out_{name}'" for name in outputs)} }}
    """)
    command("stream", tmp_path / "job.toml", "--backlog")

    assert {
        name: spark.read.jdbc(url, f"out_{name}").count() for name in outputs
    } == dict(
        collect_sql_rows(
            """SELECT counter, count(*) FROM counters WHERE is_closed GROUP BY ALL
            UNION ALL SELECT 'detail', count(text) FROM records""",
            awkward_dir,
        )
    )


def test_kafka_example_configures_every_stage(monkeypatch):
    # Dummy credentials, used only by this test.
    monkeypatch.setenv("ADVERTIDE_DB_USER", "someone")
    monkeypatch.setenv("ADVERTIDE_DB_PASSWORD", "pw-${NOT_EXPANDED}")
    deployment = read_settings(str(EXAMPLES / "kafka_postgres.toml"))
    publisher, analysis, monitors, upserts = deployment.stages

    assert isinstance(analysis.topic, KafkaTopic) and publisher.key is None
    assert analysis.detail_copy.options == {
        "user": "someone",
        "password": "pw-${NOT_EXPANDED}",
    }
    assert monitors.sinks.keys() == MONITORS.keys()
    assert upserts.keyword_counter and upserts.current_messages
    assert "pw-" not in repr(deployment)


@pytest.mark.parametrize(
    "text, complaint",
    [
        ("not toml", "job.toml"),
        (MINIMAL_CONFIG, "no stage to run"),
        (MINIMAL_CONFIG + 'servers = "s"', "topic: give either"),
        (MINIMAL_CONFIG + "[analysis]", "analysis: missing .* 'store'"),
        (MINIMAL_CONFIG + "[monitors]\nweather.console = true", "unknown monitors"),
        (ANALYSIS_CONFIG + 'latenes = "1 hour"', "analysis: .* 'latenes'"),
        (
            ANALYSIS_CONFIG + 'window = "${NO_SUCH_VARIABLE}"',
            "NO_SUCH_VARIABLE is not set",
        ),
        (ANALYSIS_CONFIG + 'topic_terms = ["Java"]', "not lower case"),
        (ANALYSIS_CONFIG + "outputs.median.console = true", "unknown counters"),
        (ANALYSIS_CONFIG + "outputs.total = {}", "total: give one of"),
        (ANALYSIS_CONFIG + 'outputs.total.table = "t"', "database: missing .* 'url'"),
    ],
)
def test_invalid_settings_raise_descriptive_error(tmp_path, text, complaint):
    (tmp_path / "job.toml").write_text(text)
    with pytest.raises(SettingsError, match=complaint):
        read_settings(str(tmp_path / "job.toml"))
