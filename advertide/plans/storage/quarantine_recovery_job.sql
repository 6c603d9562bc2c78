WITH undated AS (
    SELECT msg_partition, msg_offset, sent_at,
        CASE WHEN regexp_full_match(
            sent_time,
            '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?'
                || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?'
        ) AND sent_time >= '0001' THEN try_cast(sent_time[:19] AS TIMESTAMP) - coalesce(
            try_cast(ltrim(regexp_extract(sent_time[20:], '[+-].*'), '+') || ':00' AS INTERVAL),
            INTERVAL 0 SECOND
        ) END AS iso,
        CASE WHEN regexp_full_match(sent_time, '\d{10}')
            THEN make_timestamp(sent_time::BIGINT * 1000000) END AS epoch
    FROM records
    WHERE text IS NOT NULL AND event_time IS NULL
),
recovered AS (
    SELECT msg_partition, msg_offset,
        CASE WHEN iso IS NOT NULL THEN 'iso' WHEN epoch IS NOT NULL THEN 'epoch' ELSE 'arrival' END
            AS basis,
        coalesce(iso, epoch, date_trunc('second', sent_at)) AS createddatetimeutc
    FROM undated
),
minutes AS (
    SELECT date_trunc('minute', coalesce(event_time, createddatetimeutc)) AS start,
        count(*) AS total_count, count(*) FILTER (is_high) AS high_count,
        sum(len(split(keywords, ',')))::BIGINT AS keyword_count
    FROM records LEFT JOIN recovered USING (msg_partition, msg_offset)
    GROUP BY ALL
)
SELECT * EXCLUDE (start)
FROM recovered JOIN minutes ON start = date_trunc('minute', createddatetimeutc)
