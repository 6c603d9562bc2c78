SELECT
    minute AS start, minute + INTERVAL 1 MINUTE AS "end",
    count(*) AS total_count, count(*) FILTER (is_high) AS high_count,
    high_count / total_count AS high_share
FROM records
GROUP BY minute
QUALIFY minute + INTERVAL 2 MINUTE <= max(max(event_time)) OVER ()
