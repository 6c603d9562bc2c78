SELECT
    post_id,
    CASE WHEN text IS NOT NULL THEN len(intents) > 0 END AS has_intent,
    CASE WHEN text IS NOT NULL THEN len(topics)::INT END AS topic_count,
    confidence,
    keywords
FROM archive
