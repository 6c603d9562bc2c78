WITH timed AS (
    SELECT minute, is_high, max(event_time) OVER (
        ORDER BY epoch_us(sent_at) // 5000000 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS latest_before
    FROM records
    WHERE event_time IS NOT NULL
)
SELECT
    delay_minutes,
    count(minute) AS records,
    count(*) FILTER (is_lost) AS lost_records,
    count(*) FILTER (is_lost AND is_high) AS lost_high,
    count(DISTINCT minute) FILTER (is_lost) AS affected_windows
FROM (
    SELECT *, minute + to_minutes(1 + delay_minutes) <= latest_before AS is_lost
    FROM (SELECT unnest([0, 1, 5, 15, 60, 1440]) AS delay_minutes) LEFT JOIN timed ON true
)
GROUP BY delay_minutes
