"""Tests that sketch-based jobs stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from advertide.plans.hashtags.heavy import approx_heavy_hashtags, find_frequent_hashtags
from advertide.plans.health.delays import approx_ingest_lag_quantiles
from advertide.plans.market.advertisers import (
    estimate_advertiser_overlap,
    approx_advertiser_overlap,
    approx_keyword_authors,
    estimate_distinct_authors,
    build_daily_author_sketches,
)
from advertide.streaming.counts import stream_approx_active_authors
from tests.builders import at, make_post, write_tables
from tests.comparison import collect_sorted_rows, collect_sql_rows


def approx_count(count, of=None):
    return pytest.approx(count, abs=max(2, 0.05 * (of or count)))


def test_daily_and_cumulative_advertiser_counts_are_within_tolerance(spark, data_dir):
    daily_authors = collect_sql_rows(
        """SELECT keyword, created_at::DATE, list(DISTINCT author_id)
        FROM adverts, unnest(topics) AS found(keyword)
        WHERE author_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    expected, seen_authors = [], {}
    for keyword, day, authors in daily_authors:
        seen_authors.setdefault(keyword, set()).update(authors)
        expected.append(
            (
                keyword,
                day,
                approx_count(len(authors)),
                approx_count(len(seen_authors[keyword])),
            )
        )
    assert collect_sorted_rows(approx_keyword_authors(spark, data_dir)) == expected


def test_incremental_run_needs_only_stored_sketches_for_previous_days(spark, tmp_path):
    for day, authors in enumerate([(1, 2), (2, 3, 4)]):
        posts = [
            make_post(author_id, author_id=author_id, created_at=at(days=day))
            for author_id in authors
        ]
        input_dir = write_tables(tmp_path / f"day{day}", posts=posts)
        estimates = approx_keyword_authors(spark, input_dir, str(tmp_path / "out"))
    assert [row[2:] for row in collect_sorted_rows(estimates)] == [(2, 2), (3, 4)]


def test_advertiser_overlap_is_within_tolerance(spark, data_dir):
    topic_authors = collect_sql_rows(
        """SELECT keyword, list(DISTINCT author_id) FROM adverts, unnest(topics) AS found(keyword)
        WHERE author_id IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    expected = []
    for (topic_a, authors_a), (topic_b, authors_b) in combinations(topic_authors, 2):
        overlap_size = len(set(authors_a) & set(authors_b))
        union_size = len({*authors_a, *authors_b})
        expected.append(
            (
                topic_a,
                topic_b,
                approx_count(overlap_size, of=union_size),
                approx_count(union_size),
            )
        )
    assert collect_sorted_rows(approx_advertiser_overlap(spark, data_dir)) == expected


def test_author_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    texts = F.lit(["hiring java", "hiring kafka", "hiring java kafka"])
    posts = spark.range(150_000).select(
        F.col("id").alias("author_id"),
        F.get(texts, (F.col("id") % 3).cast("int")).alias("text"),
        F.lit(at()).alias("created_at"),
    )
    estimates = estimate_distinct_authors(build_daily_author_sketches(posts))
    assert [row.authors_to_date for row in estimates.collect()] == [
        approx_count(100_000)
    ] * 2
    assert collect_sorted_rows(estimate_advertiser_overlap(posts)) == [
        ("java", "kafka", approx_count(50_000, of=150_000), approx_count(150_000))
    ]


def test_heavy_hitters_include_all_frequent_and_no_rare_hashtags(spark, data_dir):
    exact_counts = dict(
        collect_sql_rows(
            """SELECT tag, count(*) FROM (SELECT post_id FROM posts) JOIN archive USING (post_id),
            unnest(hashtags) AS found(tag) GROUP BY ALL""",
            data_dir,
        )
    )
    total = sum(exact_counts.values())
    rows = approx_heavy_hashtags(spark, data_dir).collect()
    assert {row.hashtag for row in rows} >= {
        tag for tag in exact_counts if exact_counts[tag] >= 0.005 * total
    }
    for tag, uses, total_uses in rows:
        assert exact_counts[tag] >= 0.004 * total
        assert (uses, total_uses) == (
            pytest.approx(exact_counts[tag], abs=0.001 * total),
            total,
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    tag = (
        F.when(row_id % 3 == 0, "hot")
        .when(row_id % 150 == 1, "warm")
        .when(row_id % 300 == 2, "cool")
        .otherwise(row_id.cast("string"))
    )
    entities = F.struct(F.array(F.struct(tag.alias("tag"))).alias("hashtags"))
    assert collect_sorted_rows(
        find_frequent_hashtags(spark.range(300_000).withColumn("entities", entities))
    ) == [
        ("hot", pytest.approx(100_000, abs=300), 300_000),
        ("warm", pytest.approx(2_000, abs=300), 300_000),
    ]


def test_lag_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    daily_lags = collect_sql_rows(
        """SELECT sent_at::DATE, list_sort(list(floor((epoch_us(sent_at) - epoch_us(event_time))
        / 1000)::BIGINT)) FROM records WHERE event_time IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    rows = collect_sorted_rows(approx_ingest_lag_quantiles(spark, data_dir))
    for (day, lags), (row_day, count, *estimates, max_lag) in zip(
        daily_lags, rows, strict=True
    ):
        assert (row_day, count, max_lag) == (day, len(lags), lags[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in lags
            assert bisect_left(lags, estimate) <= (quantile + 0.002) * count
            assert bisect_right(lags, estimate) >= (quantile - 0.002) * count


def test_estimates_active_authors_per_closed_hourly_window(spark, data_dir):
    hourly_counts = collect_sql_rows(
        """SELECT date_trunc('hour', event_time) AS start, count(*), count(DISTINCT author_id)
        FROM records GROUP BY start
        HAVING start + INTERVAL 61 MINUTE <= (SELECT max(event_time) FROM records)""",
        data_dir,
    )
    assert collect_sorted_rows(
        stream_approx_active_authors(spark, data_dir).drop("end")
    ) == [
        (start, message_count, approx_count(author_count))
        for start, message_count, author_count in hourly_counts
    ]
