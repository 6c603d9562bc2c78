"""Train an advert classifier on labelled posts and apply it to the archive and the topic stream."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.learning.text_model import TEST, TRAIN, TextModel, assign_split
from advertide.operators.messages import drop_nulls, parse_records
from advertide.operators.posts import get_labelled_texts, deduplicate_posts
from advertide.operators.scoring import with_advert_flag, with_scores
from advertide.sinks.reports import write_report
from advertide.sources.tables import RECORD_KEY, read_posts, read_table
from advertide.sources.topics import stream_records
from advertide.streaming.runner import drain_to_table
from advertide.workspace import resolve_job_folder, staged

_NEUTRAL_PROBABILITY = 0.5
_NUM_FEATURES = 2**16


def train_advert_model(labelled: DataFrame) -> TextModel:
    """Train a logistic regression model, whose output can be interpreted as a probability."""
    estimator = LogisticRegression(regParam=0.002, maxIter=15, standardization=False)
    return TextModel.train(labelled, "is_job_ad", estimator, _NUM_FEATURES)


def with_advert_probability(df: DataFrame, model: TextModel) -> DataFrame:
    """Add the ``probability`` that ``text`` is an advert, and the ``predicted`` label."""
    if True in model.classes:
        probability = F.col("probabilities")[model.classes.index(True)]
    else:
        probability = F.lit(0.0 if model.classes else _NEUTRAL_PROBABILITY)
    scored = model.with_probabilities(df).select(
        *df.columns, probability.alias("probability")
    )
    return scored.withColumn("predicted", scored.probability >= _NEUTRAL_PROBABILITY)


def evaluate_against_keyword_baseline(
    labelled: DataFrame, model: TextModel
) -> DataFrame:
    """Compute the accuracy of the model and of the keyword score on labelled posts."""
    scored = with_advert_probability(with_advert_flag(labelled), model)
    return scored.agg(
        F.count("*").alias("posts"),
        F.avg((scored.predicted == scored.is_job_ad).cast("int")).alias(
            "model_accuracy"
        ),
        F.avg((scored.is_high == scored.is_job_ad).cast("int")).alias(
            "keyword_accuracy"
        ),
    )


def classify_adverts(posts: DataFrame, labels: DataFrame, job_dir: str) -> DataFrame:
    """Train and evaluate a model, save it to ``job_dir``, then score every post that has text."""
    labelled = staged(
        get_labelled_texts(posts, labels).withColumn("split", assign_split(F.lit(True)))
    )
    model = train_advert_model(labelled.filter(labelled.split == TRAIN))
    model.save(posts.sparkSession, f"{job_dir}/advert_model")
    test_set = labelled.filter(labelled.split == TEST)
    write_report(
        evaluate_against_keyword_baseline(test_set, model), job_dir, "advert_accuracy"
    )

    scored = with_advert_probability(
        drop_nulls(posts, "text").select("post_id", "text"), model
    )
    post_labels = labelled.select("post_id", "is_job_ad")
    predictions = deduplicate_posts(scored, "probability", "predicted").join(
        post_labels, "post_id", "left"
    )
    split = assign_split(F.isnotnull("is_job_ad")).alias("split")
    return predictions.select("post_id", split, "probability", "predicted")


def model_scores(records: DataFrame, model: TextModel) -> DataFrame:
    """Return the keyword confidence and model probability for each record with text."""
    keyword_scored = with_scores(
        drop_nulls(parse_records(records, "id", "text"), "text")
    )
    scored = with_advert_probability(keyword_scored, model)
    return scored.select(*RECORD_KEY, "id", "confidence", "probability")


@job
def job_ad_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the advert classifier and report its accuracy against the keyword baseline.

    Returns one row per post with text. A fifth of the labelled posts, selected by id, is held out
    from training with ``split`` set to 'test'. The model is saved as a new version.
    """
    posts = read_posts(spark, data_dir)
    labels = read_table(spark, data_dir, "post_labels")
    return classify_adverts(
        posts, labels, resolve_job_folder(spark, "advert_classifier", out_dir)
    )


@job
def stream_model_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the topic stream with both the saved advert model and the keyword confidence.

    Returns one row per record with text. A model is trained only if none exists in ``out_dir``, so
    scores are stable across restarts.
    """
    job_dir = resolve_job_folder(spark, "model_scoring", out_dir)
    model_path = f"{job_dir}/advert_model"
    model = TextModel.load(spark, model_path)
    if model is None:
        posts = read_posts(spark, data_dir)
        labels = read_table(spark, data_dir, "post_labels")
        train_advert_model(staged(get_labelled_texts(posts, labels))).save(
            spark, model_path
        )
        model = TextModel.load(spark, model_path)
    scores = model_scores(stream_records(spark, data_dir), model)
    return drain_to_table(scores, "model_scores", job_dir)
