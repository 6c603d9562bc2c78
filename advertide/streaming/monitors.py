"""Run additional counters and alerts on a topic, alongside the analysis or standalone."""

from collections.abc import Mapping
from dataclasses import dataclass

from advertide.sinks import Sink
from advertide.sources.topics import Topic
from advertide.streaming.anomalies import BURST_SETTINGS, author_bursts, keyword_spikes
from advertide.streaming.counts import (
    active_authors,
    advert_hashtag_counts,
    distinct_message_counts,
    high_shares,
)
from advertide.streaming.runner import ROCKSDB_STATE_SETTINGS, StreamJob

# Maps each monitor name to its transformation of topic records and the state settings it needs.
MONITORS = {
    "high_share": (high_shares, {}),
    "distinct_messages": (distinct_message_counts, ROCKSDB_STATE_SETTINGS),
    "advert_hashtags": (advert_hashtag_counts, {}),
    "active_authors": (active_authors, {}),
    "author_bursts": (author_bursts, BURST_SETTINGS),
    "keyword_spikes": (keyword_spikes, {}),
}


@dataclass(frozen=True)
class Monitors:
    """Configuration for running ``MONITORS``: a source topic and a sink per enabled monitor."""

    topic: Topic
    sinks: Mapping[str, Sink]

    def __post_init__(self) -> None:
        if unknown := self.sinks.keys() - MONITORS.keys():
            raise ValueError(
                f"unknown monitors {sorted(unknown)}; choose from {list(MONITORS)}"
            )

    def start(self, run: StreamJob) -> None:
        for name, sink in self.sinks.items():
            transform, settings = MONITORS[name]
            run.start(name, transform(self.topic.stream(run.spark)), sink, settings)
