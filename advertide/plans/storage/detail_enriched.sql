SELECT
    msg_partition, msg_offset, value, id, text, author_id, event_time AS createddatetimeutc,
    confidence, keywords, event_time::DATE AS event_date
FROM records
WHERE text IS NOT NULL
