SELECT
    msg_partition,
    msg_offset,
    confidence AS old_confidence,
    CASE
        WHEN len(new_intents) = 0 THEN 0
        WHEN len(new_topics) = 0 THEN 0.5
        WHEN len(new_topics) = 1 THEN 0.6
        ELSE 0.5 + len(new_topics) / len(list_topics)
    END::FLOAT AS new_confidence,
    keywords AS old_keywords,
    coalesce(array_to_string(new_intents || new_topics, ','), '') AS new_keywords
FROM (
    SELECT
        *,
        coalesce([t FOR t IN list_intents IF contains(lowered, t)], []) AS new_intents,
        coalesce([t FOR t IN list_topics IF contains(lowered, t)], []) AS new_topics
    FROM records LEFT JOIN watch_lists ON list_name = 'tech_revised'
)
WHERE is_high <> (len(new_intents) > 0 AND len(new_topics) > 0)
