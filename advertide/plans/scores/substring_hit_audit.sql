WITH terms AS (
    SELECT unnest(intent_terms) AS term, 'intent' AS category FROM standard
    UNION ALL
    SELECT unnest(topic_terms), 'topic' FROM standard
),
hits AS (
    SELECT
        term, category, post_id,
        regexp_matches(lowered, '(^|[^a-z0-9_])' || regexp_escape(term) || '([^a-z0-9_]|$)')
            AS is_word,
        is_high AND len(if(category = 'intent', intents, topics)) = 1 AS is_alone
    FROM terms LEFT JOIN archive ON contains(lowered, term)
)
SELECT
    term,
    category,
    count(post_id) AS substring_posts,
    count(*) FILTER (is_word) AS word_posts,
    count(*) FILTER (is_alone AND NOT is_word) AS decisive_posts,
    1 - word_posts / nullif(substring_posts, 0) AS inside_share
FROM hits
GROUP BY term, category
