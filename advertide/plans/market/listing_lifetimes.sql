SELECT
    link,
    count(*) AS posts,
    count(DISTINCT author_id) AS authors,
    min(created_at) AS first_seen,
    max(created_at) AS last_seen,
    first(post_id ORDER BY created_at, post_id) AS first_post_id,
    array_to_string(list_sort(list_distinct(flatten(list(topics)))), ',') AS topics
FROM (SELECT *, unnest(links) AS link FROM adverts WHERE created_at IS NOT NULL)
GROUP BY link
