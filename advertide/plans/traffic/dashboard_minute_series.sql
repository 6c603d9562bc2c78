WITH minutes AS (
    SELECT start, count(event_time) AS total_count, count(*) FILTER (is_high) AS high_count
    FROM (
        SELECT day + to_minutes(unnest(range(1440))) AS start
        FROM (SELECT DISTINCT event_time::DATE AS day FROM records WHERE event_time IS NOT NULL)
    )
    LEFT JOIN records ON minute = start
    GROUP BY start
)
SELECT
    *,
    (sum(total_count) OVER last_hour)::BIGINT AS total_last_hour,
    (sum(high_count) OVER last_hour)::BIGINT AS high_last_hour,
    high_last_hour / nullif(total_last_hour, 0) AS high_share_last_hour
FROM minutes
WINDOW last_hour AS (ORDER BY start RANGE INTERVAL 59 MINUTE PRECEDING)
