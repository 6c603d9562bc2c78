SELECT minute AS start, minute + INTERVAL 1 MINUTE AS "end",
    count(DISTINCT (id, event_time)) AS count
FROM records
WHERE id IS NOT NULL
GROUP BY minute
QUALIFY minute + INTERVAL 2 MINUTE <= max(max(event_time)) OVER ()
