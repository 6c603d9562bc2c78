WITH stepped AS (
    SELECT connection_id, make_timestamp(epoch_us(received_at)) AS seen,
        lag(seen) OVER (PARTITION BY connection_id ORDER BY seen) AS previous
    FROM feed_lines
),
flows AS (
    SELECT *, count(*) FILTER (seen > previous + INTERVAL 40 SECOND) OVER (
        PARTITION BY connection_id ORDER BY seen
    ) AS flow
    FROM stepped
)
SELECT connection_id, min(seen) AS flowing_since, max(seen) AS silent_since, count(*) AS lines
FROM flows LEFT JOIN (
    SELECT connection_id, make_timestamp(epoch_us(min(closed_at))) AS closed
    FROM feed_connections
    GROUP BY connection_id
) USING (connection_id)
GROUP BY connection_id, flow, closed
HAVING closed IS NULL OR closed > max(seen) + INTERVAL 40 SECOND
