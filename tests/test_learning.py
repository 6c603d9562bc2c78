"""Tests for ML models: held-out accuracy, optimality and degenerate training data."""

import random
from collections import Counter

import numpy as np
import pytest

from advertide.catalog import get_all_jobs
from advertide.functions.terms import INTENT_TERMS, TOPIC_TERMS
from advertide.learning.adverts import (
    classify_adverts,
    job_ad_classifier,
    model_scores,
    stream_model_scoring,
)
from advertide.learning.families import classify_families, job_family_classifier
from advertide.learning.forecast import keyword_volume_forecast, forecast_last_day
from advertide.learning.related_terms import related_terms
from advertide.learning.score_fitting import (
    INTERCEPT,
    calibrate_scores,
    term_weight_fit,
    fit_term_weights,
)
from advertide.learning.segments import FEATURE_COLUMNS, author_segments
from advertide.learning.text_model import TextModel
from advertide.sinks.reports import read_report
from advertide.sources.tables import read_records
from tests.builders import at, frame, label, make_post
from tests.comparison import assert_same_rows, collect_sorted_rows, collect_sql_rows


def test_advert_model_halves_keyword_baseline_errors(spark, sample_dir, tmp_path):
    rows = job_ad_classifier(spark, sample_dir, str(tmp_path)).collect()
    held_out = {row.post_id: row.predicted for row in rows if row.split == "test"}
    ground_truth = collect_sql_rows(
        "SELECT post_id, is_job_ad, is_high FROM labelled WHERE post_id % 5 = 0",
        sample_dir,
    )
    errors = sum(
        held_out[post_id] != is_advert for post_id, is_advert, _ in ground_truth
    )
    keyword_errors = sum(is_high != is_advert for _, is_advert, is_high in ground_truth)

    assert sorted((row.post_id,) for row in rows) == collect_sql_rows(
        "SELECT post_id FROM archive WHERE text IS NOT NULL", sample_dir
    )
    assert errors <= keyword_errors / 2
    report = read_report(spark, str(tmp_path), "advert_accuracy").first()
    assert report.model_accuracy == pytest.approx(1 - errors / len(held_out))
    assert report.keyword_accuracy == pytest.approx(1 - keyword_errors / len(held_out))


def test_held_out_labels_do_not_leak_into_advert_model(spark, tmp_path):
    posts = frame(
        spark,
        "posts",
        [make_post(i, ["nice day", "apply now"][i % 2]) for i in range(20)],
    )

    def train_and_predict(held_out_label):
        labels = [label(i, i % 2 == 1 if i % 5 else held_out_label) for i in range(20)]
        return classify_adverts(
            posts, frame(spark, "post_labels", labels), str(tmp_path)
        )

    assert_same_rows(train_and_predict(True), train_and_predict(False))


@pytest.mark.parametrize(
    "verdict, probability", [(True, 1.0), (False, 0.0), (None, 0.5)]
)
def test_advert_probability_falls_back_to_prior_without_both_classes(
    spark, tmp_path, verdict, probability
):
    posts = frame(spark, "posts", [make_post(1), make_post(2, ""), make_post(3, None)])
    predictions = classify_adverts(
        posts, frame(spark, "post_labels", [label(1, verdict)]), str(tmp_path)
    )
    assert [row.probability for row in predictions.collect()] == [probability] * 2


def test_streaming_scores_match_batch_scores_from_saved_model(
    spark, awkward_dir, tmp_path
):
    stream_model_scoring(spark, awkward_dir, str(tmp_path))
    after_restart = stream_model_scoring(spark, awkward_dir, str(tmp_path))
    model = TextModel.load(spark, f"{tmp_path}/advert_model")
    assert_same_rows(
        after_restart, model_scores(read_records(spark, awkward_dir), model)
    )
    assert len(list((tmp_path / "advert_model").iterdir())) == 1


def test_family_model_halves_majority_class_baseline_errors(
    spark, sample_dir, tmp_path
):
    rows = job_family_classifier(spark, sample_dir, str(tmp_path)).collect()
    ground_truth = dict(
        collect_sql_rows(
            "SELECT post_id, job_family FROM labelled WHERE is_job_ad AND job_family IS NOT NULL",
            sample_dir,
        )
    )
    likely_advert_ids = {
        post_id
        for (post_id,) in collect_sql_rows("SELECT post_id FROM adverts", sample_dir)
    }
    train_class_counts = Counter(
        ground_truth[row.post_id] for row in rows if row.split == "train"
    )
    majority_class = max(train_class_counts, key=train_class_counts.get)
    held_out = [
        (ground_truth[row.post_id], row.predicted_family)
        for row in rows
        if row.split == "test"
    ]
    errors = sum(family != predicted for family, predicted in held_out)

    assert sorted(row.post_id for row in rows) == sorted(
        likely_advert_ids | ground_truth.keys()
    )
    assert errors <= sum(family != majority_class for family, _ in held_out) / 2
    report = read_report(spark, str(tmp_path), "family_accuracy").collect()
    assert sum(row.posts * (1 - row.accuracy) for row in report) == pytest.approx(
        errors
    )


@pytest.mark.parametrize("family", ["data", None])
def test_family_prediction_is_constant_with_fewer_than_two_classes(
    spark, tmp_path, family
):
    posts = frame(spark, "posts", [make_post(1), make_post(2)])
    labels = frame(spark, "post_labels", [label(1, True, family)])
    rows = classify_families(posts, labels, str(tmp_path)).collect()
    assert [row.predicted_family for row in rows] == [family] * 2


def test_regularized_loss_gradient_is_zero_at_fitted_term_weights(spark, data_dir):
    terms = [*INTENT_TERMS, *TOPIC_TERMS, INTERCEPT]
    fitted = {row.term: row for row in term_weight_fit(spark, data_dir).collect()}
    examples = collect_sql_rows(
        "SELECT intents || topics, is_job_ad FROM labelled", data_dir
    )
    features = np.array(
        [[term in (*matches, INTERCEPT) for term in terms] for matches, _ in examples]
    )
    weights = np.log([fitted[term].odds_ratio for term in terms])

    residuals = 1 / (1 + np.exp(-(features @ weights))) - [
        is_advert for _, is_advert in examples
    ]
    gradient = residuals @ features / len(examples) + 0.01 * np.append(weights[:-1], 0)
    assert np.abs(gradient).max() < 1e-7
    assert [fitted[term].posts for term in terms] == features.sum(axis=0).tolist()


def test_term_weights_are_empty_without_both_classes(spark):
    labels = frame(spark, "post_labels", [label(1, True)])
    assert fit_term_weights(frame(spark, "posts", [make_post(1)]), labels).isEmpty()


def test_calibration_pools_scores_with_decreasing_advert_rates(spark):
    score_counts = [(0, 10, 1), (500, 10, 8), (557, 30, 12), (600, 5, 5)]
    calibrated = calibrate_scores(
        frame(spark, "score int, posts bigint, adverts bigint", score_counts)
    )
    assert [row[3] for row in collect_sorted_rows(calibrated)] == pytest.approx(
        [0.1, 0.5, 0.5, 1.0]
    )


def test_authors_are_assigned_to_nearest_segment_centroid(spark, data_dir, tmp_path):
    rows = collect_sorted_rows(author_segments(spark, data_dir, str(tmp_path)))
    expected = collect_sql_rows(
        """SELECT author_id, ln(count(*)), avg(is_high::INT),
            avg(coalesce(len(links) > 0, false)::INT), avg(is_repost::INT)
        FROM archive WHERE author_id IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    assert [row[:5] for row in rows] == [
        pytest.approx(row, rel=1e-12) for row in expected
    ]

    points = np.array([row[1:5] for row in rows])
    segments = np.array([row[5] for row in rows])
    centroids = np.array(
        [
            points[segments == segment].mean(axis=0)
            for segment in range(segments.max() + 1)
        ]
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert len(centroids) == min(5, len(np.unique(points, axis=0)))
    assert (nearest == segments).mean() >= 0.99
    report = (
        read_report(spark, str(tmp_path), "segments")
        .orderBy("segment")
        .select(*FEATURE_COLUMNS)
    )
    assert np.allclose(report.collect(), centroids)


def test_forecast_reports_exact_actuals_and_mean_baseline(spark, data_dir):
    counts = Counter(
        collect_sql_rows(
            """SELECT unnest(topics), created_at::DATE, hour(created_at) FROM adverts
            WHERE created_at IS NOT NULL""",
            data_dir,
        )
    )
    *history_days, target_day = sorted({day for _, day, _ in counts})
    rows = collect_sorted_rows(keyword_volume_forecast(spark, data_dir))

    assert len(rows) == 24 * len(
        {keyword for keyword, day, _ in counts if day < target_day}
    )
    for keyword, start, actual, baseline, forecast in rows:
        mean = np.mean([counts[keyword, day, start.hour] for day in history_days])
        assert (start.date(), actual) == (
            target_day,
            counts[keyword, target_day, start.hour],
        )
        assert baseline == pytest.approx(mean)
        assert 0 <= forecast < np.inf


def test_forecast_has_lower_absolute_error_than_mean_baseline(spark, sample_dir):
    rows = keyword_volume_forecast(spark, sample_dir).collect()
    forecast_error = sum(abs(row.forecast - row.actual) for row in rows)
    assert forecast_error < sum(abs(row.baseline - row.actual) for row in rows)


def test_weekday_forecast_downweights_weekend_history(spark):
    def run_forecast(weekend_count):
        counts_from_saturday = [weekend_count, weekend_count, 100, 110, 120, 1]
        rows = [
            ("java", at(days=2 + i).date(), 0, n)
            for i, n in enumerate(counts_from_saturday)
        ]
        counts = frame(spark, "keyword string, day date, hour long, n long", rows)
        return forecast_last_day(counts).orderBy("hour_start").first().forecast

    assert [run_forecast(1), run_forecast(1000)] == pytest.approx([105, 115])


def test_word_with_same_context_is_top_suggestion(spark):
    words_by_template = {
        "we write {} code daily": ["python", "C++"],
        "she studied {} at college": ["machine learning", "statistics"],
        "the old {} is ripe": ["pear", "plum"],
    }
    texts = [
        template.format(word)
        for template, words in words_by_template.items()
        for word in words
    ]
    posts = frame(
        spark,
        "posts",
        [make_post(i, text) for i, text in enumerate([*texts, None, ""])],
    )
    suggestions = related_terms(posts, top=1, min_sightings=1).select(
        "term", "suggestion"
    )
    assert collect_sorted_rows(suggestions) == [
        ("machine learning", "statistics"),
        ("python", "c++"),
    ]


def test_rare_words_count_as_context_but_are_not_suggested(spark):
    texts = [f"rare{i} {word}" for i in range(30) for word in ("python", "rust")] + [
        "rare0 zig"
    ]
    posts = frame(spark, "posts", [make_post(i, text) for i, text in enumerate(texts)])
    assert collect_sorted_rows(
        related_terms(posts).select("suggestion", "similarity")
    ) == [("rust", 1.0)]


@pytest.mark.parametrize(
    "name",
    [
        "job_ad_classifier",
        "job_family_classifier",
        "related_term_suggestions",
        "hashtag_communities",
    ],
)
def test_model_output_has_no_nulls_on_edge_case_data(spark, awkward_dir, name):
    result = get_all_jobs()[name](spark, awkward_dir)
    assert not result.toArrow().to_pandas().isna().any(axis=None)
