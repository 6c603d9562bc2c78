SELECT
    msg_partition,
    msg_offset,
    value,
    CASE
        WHEN coalesce(value, '') = '' THEN 'no_value'
        WHEN payload IS NULL THEN 'malformed'
        WHEN json_type(payload, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'no_data'
        WHEN text IS NULL THEN 'no_text'
        WHEN event_time IS NULL THEN 'no_event_time'
        WHEN id IS NULL THEN 'no_id'
    END AS reason,
    text IS NULL AS rejected
FROM records
WHERE reason IS NOT NULL
