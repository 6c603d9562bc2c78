WITH spans AS (
    SELECT collector_id, opened_at, greatest(opened_at, coalesce(
        closed_at,
        (SELECT max(received_at) FROM feed_lines WHERE connection_id = attempt.connection_id)
    )) AS until
    FROM feed_connections AS attempt
    WHERE http_status = 200
),
gaps AS (
    SELECT collector_id, opened_at AS gap_end, max(until) OVER (
        PARTITION BY collector_id ORDER BY opened_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS gap_start
    FROM spans
    QUALIFY gap_start < gap_end
)
SELECT
    gaps.collector_id,
    make_timestamp(epoch_us(gap_start)) AS outage_start,
    make_timestamp(epoch_us(gap_end)) AS outage_end,
    count(connection_id) AS failed_attempts,
    count(*) FILTER (http_status = 429) AS rate_limited
FROM gaps
LEFT JOIN feed_connections AS attempt
    ON attempt.collector_id = gaps.collector_id AND http_status IS DISTINCT FROM 200
    AND opened_at >= gap_start AND opened_at < gap_end
GROUP BY ALL
