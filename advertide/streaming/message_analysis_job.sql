SELECT counter AS output, start, keyword, count FROM counters WHERE is_closed
UNION ALL
SELECT 'detail', minute, NULL, count(*) FROM records WHERE text IS NOT NULL GROUP BY minute
