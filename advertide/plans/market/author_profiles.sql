WITH favourites AS (
    SELECT DISTINCT ON (author_id) author_id, keyword AS top_keyword
    FROM (SELECT author_id, unnest(topics) AS keyword FROM archive)
    GROUP BY author_id, keyword
    ORDER BY count(*) DESC, keyword
)
SELECT
    author_id,
    count(*) AS posts,
    count(*) FILTER (is_high) AS high_posts,
    count(*) FILTER (is_repost) AS reposts,
    top_keyword,
    min(created_at) AS first_post,
    max(created_at) AS last_post,
    count(DISTINCT created_at::DATE) AS active_days,
    median(gap) / 1e6 AS median_gap_seconds
FROM (
    SELECT *, epoch_us(created_at)
        - lag(epoch_us(created_at)) OVER (PARTITION BY author_id ORDER BY created_at) AS gap
    FROM archive
    WHERE author_id IS NOT NULL
)
LEFT JOIN favourites USING (author_id)
GROUP BY author_id, top_keyword
