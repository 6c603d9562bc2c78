WITH traffic AS (
    SELECT connection_id, count(*) FILTER (size > 0) AS data_lines,
        count(*) FILTER (size = 0) AS keep_alives, max(silence) / 1e6 AS longest_silence_seconds
    FROM (
        SELECT connection_id, octet_length(line_bytes) AS size, epoch_us(received_at)
            - lag(epoch_us(received_at)) OVER (PARTITION BY connection_id ORDER BY received_at)
            AS silence
        FROM feed_lines
    )
    GROUP BY connection_id
)
SELECT
    connection_id,
    coalesce(data_lines, 0) AS data_lines,
    coalesce(keep_alives, 0) AS keep_alives,
    longest_silence_seconds,
    CASE coalesce(http_status, 200) WHEN 429 THEN 300 WHEN 200 THEN 5 ELSE 20 END
        AS required_wait_seconds,
    (lead(epoch_us(opened_at)) OVER (PARTITION BY collector_id ORDER BY opened_at, connection_id)
        - epoch_us(closed_at)) / 1e6 AS wait_seconds,
    wait_seconds < required_wait_seconds AS too_soon
FROM feed_connections LEFT JOIN traffic USING (connection_id)
