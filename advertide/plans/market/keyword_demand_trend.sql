WITH taken AS (
    SELECT *, created_at::DATE AS day, count(*) OVER (PARTITION BY day) AS day_posts
    FROM adverts
    WHERE NOT is_repost AND created_at IS NOT NULL
),
demand AS (
    SELECT day, keyword, count(*) AS posts, count(DISTINCT author_id) AS authors,
        len(list_distinct(flatten(list(links)))) AS links, count(*) / day_posts AS share
    FROM (SELECT *, unnest(topics) AS keyword FROM taken)
    GROUP BY day, keyword, day_posts
)
SELECT today.*, coalesce(earlier.posts, 0) AS previous_posts,
    today.posts / earlier.posts - 1 AS growth
FROM demand AS today
LEFT JOIN demand AS earlier ON earlier.keyword = today.keyword AND earlier.day = today.day - 1
