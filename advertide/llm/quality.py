"""A document quality classifier based on a sparse ensemble of weighted rules.

Every path in a forest of shallow trees over text statistics becomes a conjunctive rule, and a
lasso logistic regression selects a small subset (Friedman and Popescu, "Predictive learning via
rule ensembles", 2008). The model compiles to one column expression, so scoring a corpus is a
single scan inside the JVM, without a shuffle.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertide.llm.frames import let, stored, with_derived_columns
from advertide.llm.text_statistics import compute_text_statistics

THRESHOLD = 0.5

_GRID_STEP = 0.05
_BRANCH = re.compile(r"^ ( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE)


class Condition(NamedTuple):
    """A threshold test on a text statistic: ``> bound`` if ``above``, otherwise ``<= bound``."""

    statistic: str
    above: bool
    bound: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.bound:.4g}"

    def holds(self, statistics: Column) -> Column:
        value = statistics[self.statistic]
        return value > self.bound if self.above else value <= self.bound


Rule = tuple[Condition, ...]


def _evaluate_rule(rule: Rule, statistics: Column) -> Column:
    return reduce(and_, (condition.holds(statistics) for condition in rule)).cast(
        "double"
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as an intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        rules = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        )
        return "\n".join([f"{self.intercept:+.3f} always", *rules])

    def score(self, text: Column) -> Column:
        """Return the probability that a text is of good quality. Null is scored as empty text."""

        def log_odds(statistics: Column) -> Column:
            terms = [
                weight * _evaluate_rule(rule, statistics)
                for rule, weight in self.weights.items()
            ]
            terms = F.array(*terms).cast("array<double>")
            return F.aggregate(
                terms, F.lit(self.intercept), lambda acc, term: acc + term
            )

        return 1 / (1 + F.exp(-let(compute_text_statistics(text), log_odds)))


def fit_rule_ensemble(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    num_trees: int = 20,
    max_depth: int = 3,
    penalty: float = 0.001,
    seed: int = 1,
) -> RuleEnsemble:
    """Train on ``documents`` (doc_id, text) and ``labels`` (doc_id, quality: 1 good, 0 bad).

    The model is fitted on at most ``max_examples`` labelled documents, sampled by a hash of their
    ids; this also caps the size of the broadcast join. Rules have up to ``max_depth`` conditions,
    and a higher lasso ``penalty`` keeps fewer rules. Labels that are null, not 0 or 1, or without
    a matching document are ignored. Duplicate labels count once, and conflicting ones both count.
    Unless both classes are present, the model has no rules and predicts the smoothed fraction of
    good examples, which is 0.5 for an empty training set.
    """
    examples = stored(_sample_training_examples(documents, labels, max_examples, seed))
    num_good, num_bad = examples.select(
        *(F.count_if(examples.label == label) for label in (1, 0))
    ).first()
    rules = (
        _generate_candidate_rules(examples, num_trees, max_depth, seed)
        if num_good and num_bad
        else []
    )
    if not rules:
        return RuleEnsemble(math.log((num_good + 1) / (num_bad + 1)), {})

    rule_features = F.array(
        *(_evaluate_rule(rule, examples.statistics) for rule in rules)
    )
    lasso = LogisticRegression(
        regParam=penalty,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    ).fit(examples.select("label", array_to_vector(rule_features).alias("features")))
    weights = zip(rules, lasso.coefficients.toArray().tolist(), strict=True)
    return RuleEnsemble(
        lasso.intercept, {rule: weight for rule, weight in weights if weight}
    )


def with_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 for good, 0 for bad), computed from each row's full text.

    Null and empty texts get the same score. Existing columns with these two names are replaced,
    other columns pass through, and duplicate rows are preserved.
    """
    return with_derived_columns(
        documents,
        model.score(F.col("text")),
        lambda score: {"score": score, "predicted": (score >= THRESHOLD).cast("int")},
    )


def keep_good_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Filter to the rows that ``with_quality`` predicts to be good, without adding columns."""
    return documents.filter(model.score(F.col("text")) >= THRESHOLD)


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, limit: int, seed: int
) -> DataFrame:
    def sample_by_hash(df: DataFrame) -> DataFrame:
        return df.orderBy(F.xxhash64(F.lit(seed), "doc_id"), *df.columns).limit(limit)

    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    sampled_labels = sample_by_hash(
        valid_labels.select("doc_id", F.col("quality").alias("label")).distinct()
    )
    labelled_docs = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    statistics = compute_text_statistics(F.col("text")).alias("statistics")
    # Duplicate document ids can fan out the join, so apply the limit again.
    return sample_by_hash(labelled_docs.select("doc_id", "label", statistics))


def _generate_candidate_rules(
    examples: DataFrame, num_trees: int, max_depth: int, seed: int
) -> list[Rule]:
    """Fit a random forest and return its distinct decision paths as rules.

    Features are quantised to so few values that splits fall midway between them, not at quantiles.
    """

    def quantise(value: Column) -> Column:
        return F.coalesce(F.exp(F.rint(F.log(value) / _GRID_STEP) * _GRID_STEP), value)

    feature_names = examples.schema["statistics"].dataType.names
    features = array_to_vector(F.transform(F.array("statistics.*"), quantise)).alias(
        "features"
    )
    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, maxBins=512, seed=seed
    )
    model = forest.fit(examples.select("label", features))
    return sorted(set(parse_tree_rules(model.toDebugString, feature_names)))


def parse_tree_rules(debug_string: str, feature_names: list[str]) -> Iterator[Rule]:
    """Yield the rule for each branch in an MLlib debug string, keeping only the tightest bounds."""
    path: list[tuple[int, Condition]] = []
    for indent, feature, op, bound in _BRANCH.findall(debug_string):
        path = [step for step in path if step[0] < len(indent)]
        path.append(
            (
                len(indent),
                Condition(feature_names[int(feature)], op == ">", float(bound)),
            )
        )
        tightest = {
            (condition.statistic, condition.above): condition for _, condition in path
        }
        yield tuple(sorted(tightest.values()))
