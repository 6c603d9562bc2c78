SELECT
    id, text, author_id, event_time AS createddatetimeutc, confidence, keywords,
    count(*) OVER same_id AS copies,
    min(sent_at) OVER same_id AS first_seen,
    sent_at AS last_seen
FROM records
WHERE id IS NOT NULL AND text IS NOT NULL
WINDOW same_id AS (PARTITION BY id)
QUALIFY row_number() OVER (same_id ORDER BY sent_at DESC, msg_partition DESC, msg_offset DESC) = 1
