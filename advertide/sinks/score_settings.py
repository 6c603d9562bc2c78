"""Save and load tuned score settings in the same TOML format as the settings file."""

import tomllib

from pyspark.sql import SparkSession

from advertide.functions.scores import DEFAULT_SCORE_SETTINGS, ScoreSettings
from advertide.storage import StoragePath


def save_score_settings(
    spark: SparkSession, folder: str, settings: ScoreSettings
) -> None:
    """Write a new file under ``<folder>/score_settings``, preserving earlier versions."""
    settings_dir = StoragePath(spark, folder) / "score_settings"
    lines = [
        "[analysis.score]",
        *(f"{name} = {value}" for name, value in vars(settings).items()),
        "",
    ]
    (settings_dir / f"{len(settings_dir.names()):06d}.toml").create_text(
        "\n".join(lines)
    )


def load_score_settings(spark: SparkSession, folder: str | None) -> ScoreSettings:
    """Load the latest saved settings, or return the defaults if ``folder`` is None."""
    if folder is None:
        return DEFAULT_SCORE_SETTINGS
    settings_dir = StoragePath(spark, folder) / "score_settings"
    if not (names := settings_dir.names()):
        raise FileNotFoundError(f"no score settings were saved in {folder}")
    return ScoreSettings(
        **tomllib.loads((settings_dir / names[-1]).read_text())["analysis"]["score"]
    )
