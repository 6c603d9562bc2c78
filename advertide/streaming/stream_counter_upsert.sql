SELECT
    minute AS start, minute + INTERVAL 1 MINUTE AS "end", keyword,
    count(*) AS count, count(DISTINCT sent_at::DATE) AS deliveries
FROM counted
WHERE kind = 'topic' AND counter = 'keyword'
GROUP BY minute, keyword
