"""A persistable text classifier for batch and streaming DataFrames."""

import json
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.storage import StoragePath

TRAIN = "train"
TEST = "test"
UNLABELED = "unlabeled"

# Split on whitespace and punctuation. URLs are reduced to their scheme, which signals a link.
_TOKEN_SEPARATOR_PATTERN = r"://\S*|[^\p{L}\p{N}#+?]+"

# Hold out one in five labelled posts, selected by id so that the split is deterministic.
_HOLDOUT_MODULUS = 5


def assign_split(has_label: Column) -> Column:
    """Assign each post to the ``TRAIN``, ``TEST`` or ``UNLABELED`` split."""
    is_held_out = F.col("post_id") % _HOLDOUT_MODULUS == 0
    return F.when(~has_label, UNLABELED).when(is_held_out, TEST).otherwise(TRAIN)


@dataclass(frozen=True)
class TextModel:
    """A classifier trained on the hashed tokens of ``text``.

    Feature hashing makes the model size independent of the vocabulary. With fewer than two classes
    no model is fitted: ``pipeline`` is None, and the only class, if any, has probability 1.
    """

    classes: tuple
    pipeline: PipelineModel | None

    @classmethod
    def train(
        cls, examples: DataFrame, label: str, estimator: Estimator, n_features: int
    ) -> Self:
        """Fit on a non-null, low-cardinality ``label``. Stage ``examples``, as it is read twice."""
        classes = tuple(
            sorted(value for (value,) in examples.select(label).distinct().collect())
        )
        if len(classes) < 2:
            return cls(classes, None)
        stages = [
            RegexTokenizer(
                inputCol="text", outputCol="words", pattern=_TOKEN_SEPARATOR_PATTERN
            ),
            HashingTF(
                inputCol="words",
                outputCol="features",
                numFeatures=n_features,
                binary=True,
            ),
        ]
        class_index = F.array_position(F.lit(list(classes)), F.col(label)) - 1
        indexed = examples.select("text", class_index.cast("double").alias("label"))
        classifier = estimator.fit(PipelineModel(stages).transform(indexed))
        return cls(classes, PipelineModel([*stages, classifier]))

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add a ``probabilities`` array in ``classes`` order. Requires non-null ``text``."""
        if self.pipeline is None:
            constant_probabilities = F.lit([1.0] * len(self.classes)).cast(
                "array<double>"
            )
            return df.withColumn("probabilities", constant_probabilities)
        probabilities = vector_to_array(F.col("probability")).alias("probabilities")
        return self.pipeline.transform(df).select(*df.columns, probabilities)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under ``path``, leaving earlier versions unchanged."""
        root = StoragePath(spark, path)
        version_dir = root / f"{len(root.names()):06d}"
        if self.pipeline is not None:
            self.pipeline.write().session(spark).save(str(version_dir / "pipeline"))
        (version_dir / "classes.json").create_text(json.dumps(self.classes))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self | None:
        """Load the latest fully saved version under ``path``, or return None if there is none."""
        root = StoragePath(spark, path)
        for version in reversed(root.names()):
            if (classes_file := root / version / "classes.json").exists():
                classes = tuple(json.loads(classes_file.read_text()))
                if len(classes) < 2:
                    return cls(classes, None)
                reader = PipelineModel.read().session(spark)
                return cls(classes, reader.load(str(root / version / "pipeline")))
        return None
