"""Tune the base score and single-topic bonus with a grid search over labelled posts."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.scores import DEFAULT_SCORE_SETTINGS, ScoreSettings
from advertide.functions.terms import TOPIC_TERMS
from advertide.operators.posts import get_labelled_texts
from advertide.operators.scoring import with_scores
from advertide.sinks.score_settings import save_score_settings
from advertide.sources.tables import create_literal_df, read_posts, read_table
from advertide.workspace import resolve_job_folder, staged

BASE_PCT_GRID = range(30, 81, 5)
BONUS_PCT_GRID = range(0, 31, 5)

_PARAM_COLUMNS = ["base_pct", "bonus_pct"]
# Scaling by this factor makes every score on the grid an integer, so losses compare exactly.
_SCORE_DENOMINATOR = 100 * len(TOPIC_TERMS)


def evaluate_param_grid(labelled: DataFrame) -> DataFrame:
    """Compute train and test MSE per parameter combination and flag the best on the train set.

    Posts are pre-aggregated by their score inputs, so expanding the grid adds negligible cost.
    """
    counts = (
        with_scores(labelled)
        .groupBy(
            (F.col("post_id") % 5 == 0).alias("is_test"),
            (F.size("intents") > 0).alias("has_intent"),
            F.size("topics").alias("n"),
            "is_job_ad",
        )
        .agg(F.count("*").cast("decimal(20, 0)").alias("posts"))
        .withColumn("base_pct", F.explode(F.lit(list(BASE_PCT_GRID))))
        .withColumn("bonus_pct", F.explode(F.lit(list(BONUS_PCT_GRID))))
    )
    topic_score = F.when(counts.n == 1, counts.bonus_pct * len(TOPIC_TERMS)).otherwise(
        100 * counts.n
    )
    score = F.when(
        counts.has_intent, counts.base_pct * len(TOPIC_TERMS) + topic_score
    ).otherwise(0)
    error = score - _SCORE_DENOMINATOR * counts.is_job_ad.cast("int")

    def sum_squared_error(in_split: Column) -> Column:
        return F.sum(F.when(in_split, counts.posts * (error * error)))

    def mean_squared_error(in_split: Column) -> Column:
        return (
            sum_squared_error(in_split).cast("double")
            / F.sum(F.when(in_split, counts.posts))
            / _SCORE_DENOMINATOR**2
        )

    losses = counts.groupBy(_PARAM_COLUMNS).agg(
        mean_squared_error(~counts.is_test).alias("train_loss"),
        mean_squared_error(counts.is_test).alias("test_loss"),
        sum_squared_error(~counts.is_test).alias("exact"),
    )
    grid = create_literal_df(
        labelled.sparkSession,
        list(product(BASE_PCT_GRID, BONUS_PCT_GRID)),
        *_PARAM_COLUMNS
    )
    grid = grid.select(*(grid[name].cast("int") for name in _PARAM_COLUMNS))
    results = grid.join(losses, _PARAM_COLUMNS, "left")
    is_default = (results.base_pct / 100 == DEFAULT_SCORE_SETTINGS.base) & (
        results.bonus_pct / 100 == DEFAULT_SCORE_SETTINGS.single_bonus
    )
    rank_window = Window.orderBy(
        "exact", ~(results.exact.isNull() & is_default), *_PARAM_COLUMNS
    )
    return results.withColumn("chosen", F.row_number().over(rank_window) == 1).drop(
        "exact"
    )


@job
def score_tuning_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Grid-search 77 base score and single-topic bonus pairs on labelled posts; save the best.

    Posts whose id is divisible by 5 are held out as the test set. Scoring jobs use the saved
    settings when their ``score_from`` points to this job's output directory.
    """
    labels = read_table(spark, data_dir, "post_labels")
    losses = staged(
        evaluate_param_grid(get_labelled_texts(read_posts(spark, data_dir), labels))
    )
    best_row = losses.filter("chosen").first()
    best_settings = ScoreSettings(best_row.base_pct / 100, best_row.bonus_pct / 100)
    save_score_settings(
        spark, resolve_job_folder(spark, "score_tuning", out_dir), best_settings
    )
    return losses
