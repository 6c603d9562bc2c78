WITH counts AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, event_time) AS start, keyword, count(*) AS count,
        max(event_time) AS latest
    FROM (SELECT event_time, unnest(topics) AS keyword FROM records WHERE event_time IS NOT NULL)
    GROUP BY ALL
)
SELECT start, start + INTERVAL 10 MINUTE AS "end", keyword, count, coalesce(sum(count) OVER (
    PARTITION BY keyword ORDER BY start
    RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 10 MINUTE PRECEDING
), 0)::BIGINT AS previous_hour
FROM counts
QUALIFY count >= 5 AND count * 6 > 3 * previous_hour
    AND start + INTERVAL 11 MINUTE <= max(latest) OVER ()
