SELECT
    start,
    "end",
    sum(count) FILTER (counter = 'total')::BIGINT AS total_count,
    sum(count) FILTER (counter = 'high')::BIGINT AS high_count,
    sum(count) FILTER (counter = 'keyword')::BIGINT AS keyword_count
FROM all_counters
WHERE kind = 'feed' AND is_closed
GROUP BY start, "end"
HAVING total_count IS NOT NULL
