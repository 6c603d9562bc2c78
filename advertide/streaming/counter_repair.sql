SELECT
    start,
    start + INTERVAL 1 MINUTE AS "end",
    coalesce(count, 0) AS stored_count,
    coalesce(n, 0) AS detail_count
FROM daily_total_counter
FULL JOIN (
    SELECT minute AS start, count(*) AS n FROM records WHERE text IS NOT NULL GROUP BY minute
) USING (start)
WHERE stored_count <> detail_count
    AND start + INTERVAL 2 MINUTE <= (SELECT max(event_time) FROM records)
