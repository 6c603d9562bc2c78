SELECT
    hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, keyword))::INT AS rank,
    keyword,
    count(*) AS count,
    count(*) / taken AS share
FROM (
    SELECT *, unnest(topics) AS keyword
    FROM (
        SELECT date_trunc('hour', event_time) AS hour_start, topics,
            count(*) OVER (PARTITION BY hour_start) AS taken
        FROM records
        WHERE is_high AND event_time IS NOT NULL
    )
)
GROUP BY hour_start, keyword, taken
QUALIFY rank <= 5
