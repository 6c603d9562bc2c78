"""Classify adverts into job families, so that demand can be aggregated by family."""

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.learning.text_model import TEST, TRAIN, TextModel, assign_split
from advertide.operators.messages import drop_nulls
from advertide.operators.posts import get_labelled_texts
from advertide.operators.scoring import filter_likely_adverts
from advertide.sinks.reports import write_report
from advertide.sources.tables import read_posts, read_table
from advertide.workspace import resolve_job_folder, staged

# Smaller than for the advert model, because there is one weight per feature and family.
_NUM_FEATURES = 2**14


def train_family_model(labelled: DataFrame) -> TextModel:
    """Train a complement naive Bayes model, which fits in one pass and handles class imbalance."""
    return TextModel.train(
        labelled, "job_family", NaiveBayes(modelType="complement"), _NUM_FEATURES
    )


def with_predicted_family(df: DataFrame, model: TextModel) -> DataFrame:
    """Add the most probable family as ``predicted_family``; null if the model has no classes."""
    argmax = (
        F.array_position("probabilities", F.array_max("probabilities")).cast("int") - 1
    )
    family = F.get(F.lit(list(model.classes)).cast("array<string>"), argmax)
    return model.with_probabilities(df).select(
        *df.columns, family.alias("predicted_family")
    )


def compute_accuracy_per_family(labelled: DataFrame, model: TextModel) -> DataFrame:
    """Return the labelled post count and model accuracy for each job family."""
    is_correct = F.col("predicted_family").eqNullSafe(F.col("job_family"))
    by_family = with_predicted_family(labelled, model).groupBy("job_family")
    return by_family.agg(
        F.count("*").alias("posts"), F.avg(is_correct.cast("int")).alias("accuracy")
    )


def classify_families(posts: DataFrame, labels: DataFrame, job_dir: str) -> DataFrame:
    """Train and evaluate a model, save it to ``job_dir``, and classify labelled and likely adverts."""
    adverts = drop_nulls(
        get_labelled_texts(posts, labels).filter("is_job_ad"), "job_family"
    )
    labelled = staged(adverts.withColumn("split", assign_split(F.lit(True))))
    model = train_family_model(labelled.filter(labelled.split == TRAIN))
    model.save(posts.sparkSession, f"{job_dir}/family_model")
    test_set = labelled.filter(labelled.split == TEST)
    write_report(
        compute_accuracy_per_family(test_set, model), job_dir, "family_accuracy"
    )

    likely_adverts = filter_likely_adverts(posts).select(
        "post_id", "text", F.lit(False).alias("is_example")
    )
    candidates = likely_adverts.union(labelled.select("post_id", "text", F.lit(True)))
    by_post = with_predicted_family(candidates, model).groupBy(
        "post_id", "predicted_family"
    )
    predictions = by_post.agg(assign_split(F.bool_or("is_example")).alias("split"))
    return predictions.select("post_id", "split", "predicted_family")


@job
def job_family_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the job family classifier and report its accuracy per family.

    Returns one row per labelled or likely advert, so that demand can be aggregated by family. The
    model is saved as a new version.
    """
    posts = read_posts(spark, data_dir)
    labels = read_table(spark, data_dir, "post_labels")
    return classify_families(
        posts, labels, resolve_job_folder(spark, "family_classifier", out_dir)
    )
