SELECT
    sent_at::DATE AS day,
    CASE
        WHEN coalesce(value, '') = '' THEN 'no_value'
        WHEN payload IS NULL THEN 'malformed'
        WHEN json_type(payload, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'no_data'
        WHEN text IS NULL THEN 'no_text'
        WHEN event_time IS NULL THEN 'no_event_time'
        WHEN id IS NULL THEN 'no_id'
        ELSE 'sound'
    END AS outcome,
    count(*) OVER (PARTITION BY day, outcome) AS records,
    count(*) OVER (PARTITION BY day, outcome) / count(*) OVER (PARTITION BY day) AS share,
    msg_partition, msg_offset
FROM records
QUALIFY row_number() OVER (PARTITION BY day, outcome ORDER BY msg_partition, msg_offset) = 1
