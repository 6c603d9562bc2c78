SELECT
    msg_partition, msg_offset, unnest(split(keywords, ',')) AS keyword,
    (generate_subscripts(split(keywords, ','), 1) - 1)::INT AS keyword_no,
    id, event_time AS createddatetimeutc, confidence
FROM records
