"""Build a streaming job from a TOML file, so that endpoints and terms are not hardcoded.

The file defines one topic and the stages that use it: ``publish``, ``analysis``, ``monitors`` and
``merged_tables``. ``${NAME}`` in a value expands to an environment variable, which keeps passwords
out of the file. Each section's valid keys are the parameters of its builder below.
"""

import os
import re
import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, TypeVar

from pyspark.sql import SparkSession

from advertide.functions.scores import ScoreSettings
from advertide.functions.terms import INTENT_TERMS, TOPIC_TERMS, TermLists
from advertide.operators.counters import MINUTE_WINDOWS, WindowConfig
from advertide.sinks import ConsoleSink, Sink
from advertide.sinks.database import DatabaseTable
from advertide.sinks.files import ParquetTable
from advertide.sinks.messages import MessageStore
from advertide.sources.topics import FolderTopic, KafkaTopic, Topic
from advertide.streaming.analysis import Analysis
from advertide.streaming.monitors import Monitors
from advertide.streaming.publishing import DEFAULT_KEY, Publisher
from advertide.streaming.runner import LIVE_TRIGGER_INTERVAL, StreamJob
from advertide.streaming.upserts import MergedTables

Section = Mapping[str, Any]
Built = TypeVar("Built")


class SettingsError(ValueError):
    """Raised when settings are missing, conflicting or unrecognized."""


@dataclass(frozen=True)
class Deployment:
    """A streaming job's stages, in data flow order, and its runtime options."""

    stages: Sequence[Publisher | Analysis | Monitors | MergedTables]
    checkpoints: str
    interval: str = LIVE_TRIGGER_INTERVAL
    state_partitions: int | None = None

    def run(self, spark: SparkSession, live: bool) -> None:
        """Run until a query terminates or, if not ``live``, until the backlog is processed."""
        with StreamJob(
            spark, self.checkpoints, live, self.interval, self.state_partitions
        ) as job:
            for stage in self.stages:
                stage.start(job)


def read_settings(path: str) -> Deployment:
    """Read and validate a settings file without starting queries or opening connections."""
    try:
        with open(path, "rb") as file:
            settings = tomllib.load(file)
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise SettingsError(f"{path}: {error}") from error
    return _build_from_section(path, _build_deployment, _expand_env_vars(settings))


def _expand_env_vars(value: Any) -> Any:
    def resolve_env_var(match: re.Match[str]) -> str:
        if match[1] not in os.environ:
            raise SettingsError(f"the environment variable {match[1]} is not set")
        return os.environ[match[1]]

    if isinstance(value, dict):
        return {
            key: _expand_env_vars(nested_value) for key, nested_value in value.items()
        }
    return (
        re.sub(r"\$\{(\w+)\}", resolve_env_var, value)
        if isinstance(value, str)
        else value
    )


def _build_from_section(
    section_name: str, builder: Callable[..., Built], section: Section, *args: Any
) -> Built:
    """Call a builder with a section as keyword arguments, prefixing errors with the section name."""
    try:
        return builder(*args, **section)
    except (TypeError, ValueError) as error:
        message = re.sub(r"^[\w.]+\(\) ", "", str(error))
        raise SettingsError(f"{section_name}: {message}") from error


def _build_deployment(
    *,
    topic: Section,
    publish: Section | None = None,
    analysis: Section | None = None,
    monitors: Section | None = None,
    merged_tables: Section | None = None,
    database: Section | None = None,
    **running: Any,
) -> Deployment:
    source = _build_from_section("topic", _build_topic, topic)
    stages = []
    if publish is not None:
        stages.append(_build_from_section("publish", _build_publisher, publish, source))
    if analysis is not None:
        stages.append(
            _build_from_section("analysis", _build_analysis, analysis, source, database)
        )
    if monitors:
        stages.append(Monitors(source, _build_sinks(monitors, database)))
    if merged_tables:
        stages.append(
            _build_from_section("merged_tables", MergedTables, merged_tables, source)
        )
    if not stages:
        raise ValueError("there is no stage to run, such as publish or analysis")
    return Deployment(stages, **running)


def _build_topic(
    *, servers: str | None = None, folder: str | None = None, **details: Any
) -> Topic:
    if (servers is None) == (folder is None):
        raise ValueError("give either servers or folder")
    return (
        FolderTopic(folder, **details)
        if servers is None
        else KafkaTopic(servers, **details)
    )


def _build_publisher(
    topic: Topic,
    *,
    feed: str,
    set_aside: str,
    key: str = DEFAULT_KEY,
    key_by_id: bool = False,
) -> Publisher:
    return Publisher(feed, topic, ParquetTable(set_aside), None if key_by_id else key)


def _build_analysis(
    topic: Topic,
    database: Section | None,
    *,
    store: str,
    outputs: Section | None = None,
    intent_terms: Sequence[str] = INTENT_TERMS,
    topic_terms: Sequence[str] = TOPIC_TERMS,
    window: str = MINUTE_WINDOWS.length,
    lateness: str = MINUTE_WINDOWS.lateness,
    score: Section | None = None,
    **switches: bool,
) -> Analysis:
    sinks = _build_sinks(outputs or {}, database)
    detail_sink = sinks.pop("detail", None)
    terms = TermLists(tuple(intent_terms), tuple(topic_terms))
    window_config = WindowConfig(window, lateness)
    options = {
        "score": _build_from_section("score", ScoreSettings, score or {}),
        **switches,
    }
    return Analysis(
        topic, MessageStore(store), sinks, detail_sink, terms, window_config, **options
    )


def _build_sinks(sink_configs: Section, database: Section | None) -> dict[str, Sink]:
    return {
        name: _build_from_section(name, _build_sink, config, database)
        for name, config in sink_configs.items()
    }


def _build_sink(
    database: Section | None,
    *,
    folder: str | None = None,
    table: str | None = None,
    console: bool = False,
) -> Sink:
    if bool(folder) + bool(table) + console != 1:
        raise ValueError("give one of folder, table and console")
    if table:
        return _build_from_section(
            "database", DatabaseTable, {**(database or {}), "table": table}
        )
    return ParquetTable(folder) if folder else ConsoleSink()
