SELECT value, id, text, author_id, event_time AS createddatetimeutc, confidence, keywords
FROM records
WHERE text IS NOT NULL
