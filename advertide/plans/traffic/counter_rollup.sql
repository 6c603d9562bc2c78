SELECT
    grain, coalesce(period, min(start)) AS period_start, keyword,
    sum(n)::BIGINT AS count, count(*) AS active_minutes, max(n) AS peak_count,
    first(start ORDER BY n DESC, start) AS peak_minute
FROM (
    SELECT start, keyword, count AS n, unnest(['hour', 'day', 'all']) AS grain,
        unnest([date_trunc('hour', start), date_trunc('day', start), NULL]) AS period
    FROM counters
    WHERE counter = 'keyword'
)
GROUP BY grain, period, keyword
