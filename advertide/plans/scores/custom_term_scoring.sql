SELECT
    post_id,
    list_name,
    CASE
        WHEN len(own_intents) = 0 THEN 0
        WHEN len(own_topics) = 0 THEN 0.5
        WHEN len(own_topics) = 1 THEN 0.6
        ELSE 0.5 + len(own_topics) / len(list_topics)
    END::FLOAT AS confidence,
    array_to_string(own_intents || own_topics, ',') AS keywords
FROM (
    SELECT
        post_id, list_name, list_topics,
        [t FOR t IN list_intents IF contains(lowered, t)] AS own_intents,
        [t FOR t IN list_topics IF contains(lowered, t)] AS own_topics
    FROM archive, watch_lists
)
WHERE len(own_intents) + len(own_topics) > 0
