"""Use labelled posts to fit term weights and calibrate the keyword score to a probability."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.terms import DEFAULT_TERMS, TermLists
from advertide.operators.posts import get_labelled_texts
from advertide.operators.scoring import with_scores
from advertide.plans.scores.evaluation import count_labels_by_score
from advertide.sinks.files import create_empty_df
from advertide.sources.tables import create_literal_df, read_posts, read_table
from advertide.workspace import staged

INTERCEPT = "(intercept)"


def fit_term_weights(
    posts: DataFrame,
    labels: DataFrame,
    terms: TermLists = DEFAULT_TERMS,
    reg_param: float = 0.01,
) -> DataFrame:
    """Fit each term's odds ratio with ridge logistic regression; empty unless both classes occur.

    Posts with the same matched terms and label are pre-aggregated into one weighted training row.
    """
    spark = posts.sparkSession
    vocabulary = list(dict.fromkeys(terms.intent + terms.topic))
    scored = with_scores(get_labelled_texts(posts, labels), terms)
    aggregated = staged(
        scored.groupBy(
            F.concat("intents", "topics").alias("found"), "is_job_ad"
        ).count()
    )
    term_col = F.explode(F.array_union("found", F.lit([INTERCEPT]))).alias("term")
    by_term = aggregated.select(term_col, "is_job_ad", "count").groupBy("term")
    has_both_classes = F.min("is_job_ad") != F.max("is_job_ad")
    term_stats = by_term.agg(
        F.sum("count").alias("posts"), has_both_classes.alias("mixed")
    ).collect()
    if not any(row.mixed for row in term_stats):
        return create_empty_df(spark, "term string, posts bigint, odds_ratio double")

    indicators = F.transform(
        F.lit(vocabulary), lambda term: F.array_contains("found", term).cast("double")
    )
    train_set = aggregated.withColumns(
        {
            "features": array_to_vector(indicators),
            "label": aggregated.is_job_ad.cast("double"),
        }
    )
    model = LogisticRegression(
        regParam=reg_param,
        standardization=False,
        weightCol="count",
        tol=1e-12,
        maxIter=300,
    ).fit(train_set)
    weights = [
        *zip(vocabulary, model.coefficients, strict=True),
        (INTERCEPT, model.intercept),
    ]
    post_counts = {row.term: row.posts for row in term_stats}
    rows = [
        (term, post_counts.get(term, 0), math.exp(weight)) for term, weight in weights
    ]
    return create_literal_df(spark, rows, "term", "posts", "odds_ratio")


def calibrate_scores(score_counts: DataFrame) -> DataFrame:
    """Add a calibrated ``probability`` using isotonic regression of advert rate on score."""
    advert_rates = staged(score_counts).withColumns(
        {
            "position": F.col("score").cast("double"),
            "label": F.col("adverts") / F.col("posts"),
        }
    )
    if advert_rates.isEmpty():
        return advert_rates.select(
            *score_counts.columns, advert_rates.label.alias("probability")
        )
    estimator = IsotonicRegression(
        featuresCol="position", weightCol="posts", predictionCol="probability"
    )
    return (
        estimator.fit(advert_rates)
        .transform(advert_rates)
        .select(*score_counts.columns, "probability")
    )


@job
def term_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how strongly each default term predicts that a post is an advert.

    The keyword score weights all terms equally. An ``odds_ratio`` near or below 1 indicates a term
    that is not a positive predictor.
    """
    return fit_term_weights(
        read_posts(spark, data_dir), read_table(spark, data_dir, "post_labels")
    )


@job
def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each confidence score to the probability that a post is an advert.

    Returns one row per distinct score (in thousandths) among labelled posts. Adjacent scores are
    pooled to one probability where the advert rate would otherwise decrease.
    """
    labels = read_table(spark, data_dir, "post_labels")
    return calibrate_scores(count_labels_by_score(read_posts(spark, data_dir), labels))
