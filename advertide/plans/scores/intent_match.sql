SELECT
    msg_partition, msg_offset, len(intents) > 0 AS has_intent,
    coalesce(array_to_string(intents, ','), '') AS intents
FROM records
WHERE text IS NOT NULL
