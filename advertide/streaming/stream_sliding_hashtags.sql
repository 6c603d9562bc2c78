WITH uses AS (
    SELECT event_time, unnest(list_distinct([
        lower(replace(regexp_replace(tag, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i' || chr(775)))
        FOR tag IN (payload ->> '$.data.entities.hashtags[*].tag')
    ])) AS hashtag
    FROM records
    WHERE is_high
)
SELECT start, start + INTERVAL 15 MINUTE AS "end", hashtag, count(*) AS count
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(unnest([0, 5, 10])) AS start
    FROM uses
)
WHERE start + INTERVAL 16 MINUTE <= (SELECT max(event_time) FROM uses)
GROUP BY start, hashtag
