"""Spark session setup and scoped session settings."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

_settings_lock = threading.RLock()


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session for the jobs. The master and cluster sizing come from spark-submit."""
    builder = SparkSession.builder.appName("advertide")
    return builder.config(map={**_DEFAULTS, **(conf or {})}).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the master is local, meaning all executors run on the driver's machine."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit.

    Overrides are visible to other threads sharing the session, so each must be safe for a query
    planned with it but executed without it. Spark's concurrent file writers, for example, are not.
    """
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
