WITH marked AS (
    SELECT author_id, event_time, is_high,
        event_time > lag(event_time) OVER (PARTITION BY author_id ORDER BY event_time)
            + INTERVAL 5 MINUTE AS starts_burst
    FROM records
    WHERE author_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT
    author_id, min(event_time) AS start, max(event_time) + INTERVAL 5 MINUTE AS "end",
    count(*) AS messages, count(*) FILTER (is_high) AS high_messages
FROM (
    SELECT *,
        count(*) FILTER (starts_burst) OVER (PARTITION BY author_id ORDER BY event_time) AS burst
    FROM marked
)
GROUP BY author_id, burst
HAVING max(event_time) + INTERVAL 6 MINUTE <= (SELECT max(event_time) FROM marked)
