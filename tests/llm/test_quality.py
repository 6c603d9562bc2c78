"""Tests for the rule ensemble: text statistics, rule extraction and held-out accuracy."""

import math

import pytest
from pyspark.sql import functions as F

from advertide.llm.frames import read_corpus_table
from advertide.llm.quality import (
    Condition,
    RuleEnsemble,
    fit_rule_ensemble,
    keep_good_quality,
    parse_tree_rules,
    with_quality,
)
from advertide.llm.queries import document_quality, is_held_out, train_quality_model
from advertide.llm.text_statistics import compute_text_statistics
from tests.comparison import get_query_plan
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"
UPPERCASE_PENALTY_MODEL = RuleEnsemble(
    2.0, {(Condition("capital_share", True, 0.5),): -5.0}
)


@pytest.fixture(scope="module")
def sample_scores(spark, sample_dir):
    return (
        document_quality(spark, sample_dir).toPandas().set_index("doc_id").sort_index()
    )


def test_computes_statistics_for_short_null_and_empty_texts(spark):
    docs_df = documents(spark, [(1, "Éa éa, b!\nb #7.\nb #7."), (2, None), (3, "")])
    stats, null_stats, empty_stats = (
        row[0]
        for row in docs_df.select(compute_text_statistics(docs_df.text)).collect()
    )
    assert (stats.words, stats.characters_per_word, stats.repeated_word_share) == (
        7,
        3,
        2 / 7,
    )
    assert (stats.capital_share, stats.digit_share, stats.symbol_share) == (
        1 / 21,
        2 / 21,
        2 / 21,
    )
    assert (stats.stops_per_word, stats.commas_per_word) == (2 / 7, 1 / 7)
    assert (stats.symbols_per_word, stats.repeated_line_share) == (2 / 7, 1 / 3)
    assert set(null_stats) == set(empty_stats) == {0.0}


def test_parses_path_to_each_tree_node_as_rule():
    debug_string = """  Tree 0 (weight 1.0):
    If (feature 0 <= 9.5)
     If (feature 0 <= 2.5E-4)
      Predict: 0.0
     Else (feature 0 > 2.5E-4)
      Predict: 1.0
    Else (feature 0 > 9.5)
     If (feature 1 <= 1.0)
      Predict: 0.0"""
    rules = [
        " and ".join(map(str, rule))
        for rule in parse_tree_rules(debug_string, ["a", "b"])
    ]
    assert rules == [
        "a <= 9.5",
        "a <= 0.00025",
        "a <= 9.5 and a > 0.00025",
        "a > 9.5",
        "a > 9.5 and b <= 1",
    ]


def test_held_out_recall_is_high_for_both_classes(spark, sample_dir, sample_scores):
    labels = (
        read_corpus_table(spark, sample_dir, "labels").toPandas().set_index("doc_id")
    )
    held_out = sample_scores[sample_scores.held_out].join(labels, how="inner")
    recall = (held_out.predicted == held_out.quality).groupby(held_out.quality).mean()
    assert recall[1] >= 0.98 and recall[0] >= 0.9
    assert sample_scores.score.between(0, 1).all()


def test_accepts_good_text_longer_than_training_examples(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    good_df = docs_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    ).where("quality = 1")
    long_doc_df = documents(
        spark, [(1, "\n".join(row.text for row in good_df.collect()))]
    )
    assert (
        with_quality(long_doc_df, train_quality_model(spark, docs_df, sample_dir))
        .first()
        .predicted
        == 1
    )


def test_held_out_labels_language_and_source_do_not_leak_into_scores(
    spark, sample_dir, sample_scores, tmp_path
):
    flipped = F.when(is_held_out(), 1 - F.col("quality")).otherwise(F.col("quality"))
    labels_df = read_corpus_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rescored = (
        document_quality(spark, str(tmp_path))
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert rescored.score.tolist() == pytest.approx(sample_scores.score.tolist())


def test_lasso_selects_few_rules_and_tolerates_invalid_labels(spark):
    docs = [
        (n, prose(60 + n, n).upper() if n % 3 == 0 else prose(60 + n, n))
        for n in range(90)
    ]
    labels = [(n, int(n % 3 != 0)) for n in range(90)]
    labels += [(1, 1), (2, None), (None, 0), (4, 7), (500, 0), (90, 1)]
    docs += [(90, None), (None, "no id"), docs[1]]
    model = fit_rule_ensemble(
        documents(spark, docs), table(spark, labels, LABELS_SCHEMA), penalty=0.01
    )
    assert 0 < len(model.weights) <= 20 and "capital_share" in str(model)
    unseen_df = documents(spark, [(1, prose(100, "x")), (2, prose(100, "x").upper())])
    assert [row.doc_id for row in keep_good_quality(unseen_df, model).collect()] == [1]


@pytest.mark.parametrize(
    ("labels", "max_examples", "odds"),
    [
        ([], 9, 1),
        ([(1, 1), (2, 1), (3, 1)], 9, 4),
        ([(1, 0), (2, 0), (3, 0)], 2, 1 / 3),
    ],
)
def test_model_is_constant_with_fewer_than_two_classes(
    spark, labels, max_examples, odds
):
    docs_df = documents(spark, [(1, "a"), (2, "b"), (3, "c")])
    model = fit_rule_ensemble(
        docs_df, table(spark, labels, LABELS_SCHEMA), max_examples
    )
    assert model == RuleEnsemble(math.log(odds), {})
    assert with_quality(docs_df, model).first().predicted == (odds >= 1)


def test_scores_edge_case_rows_on_full_text(spark):
    uppercase_tail_text = prose(20_000, 1) + prose(60_000, 2).upper()
    docs_df = documents(
        spark,
        [(1, None), (2, ""), (None, "AA"), (None, "AA"), (5, uppercase_tail_text)],
    )
    result = with_quality(
        with_conflicting_columns(docs_df.withColumn("score", F.lit("old"))),
        UPPERCASE_PENALTY_MODEL,
    )
    result = result.collect()
    assert [row.predicted for row in result] == [1, 1, 0, 0, 0]
    assert result[0].score == result[1].score == pytest.approx(1 / (1 + math.exp(-2)))
    assert_conflicting_columns_preserved(result)
    assert with_quality(documents(spark, []), UPPERCASE_PENALTY_MODEL).isEmpty()


def test_scoring_tokenizes_once_without_python_udfs_or_shuffles(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    plan = get_query_plan(with_quality(docs_df, UPPERCASE_PENALTY_MODEL))
    assert (
        "Python" not in plan and "Exchange" not in plan and plan.count(r"\s, -1)") == 1
    )
