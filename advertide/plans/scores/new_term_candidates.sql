WITH counts AS (
    SELECT word, count(*) FILTER (is_high) AS high_posts,
        count(*) FILTER (NOT is_high) AS other_posts
    FROM (
        SELECT is_high, unnest(list_distinct(regexp_extract_all(
            regexp_replace(lowered, 'https?://[^[:space:]]*', '', 'g'), '[a-z0-9]{3,}'
        ))) AS word
        FROM archive
    )
    GROUP BY word
),
totals AS (
    SELECT count(text) FILTER (is_high) AS high, count(text) FILTER (NOT is_high) AS other
    FROM archive
)
SELECT counts.*, ((high_posts + 1) / (high + 2)) / ((other_posts + 1) / (other + 2)) AS lift
FROM counts, totals, standard
WHERE high_posts >= 5 AND len([t FOR t IN intent_terms || topic_terms IF contains(word, t)]) = 0
