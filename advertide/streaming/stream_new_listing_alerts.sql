SELECT link, post_id, created_at, author_id, keywords
FROM (SELECT *, unnest(links) AS link FROM adverts WHERE created_at IS NOT NULL AND NOT is_repost)
QUALIFY coalesce(
    created_at - INTERVAL 24 HOUR
        > lag(created_at) OVER (PARTITION BY link ORDER BY created_at, post_id),
    true
)
