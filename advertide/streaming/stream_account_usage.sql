WITH owners AS (
    SELECT DISTINCT msg_partition, msg_offset, account_id
    FROM (SELECT *, unnest(payload ->> '$.matching_rules[*].id') AS named FROM records)
    JOIN committed_rules ON rule_id::VARCHAR = named
)
SELECT
    date_trunc('hour', event_time) AS start, start + INTERVAL 1 HOUR AS "end", account_id,
    count(*) AS messages, count(*) FILTER (is_high) AS high_messages
FROM records LEFT JOIN owners USING (msg_partition, msg_offset)
WHERE start + INTERVAL 61 MINUTE <= (SELECT max(event_time) FROM records)
GROUP BY ALL
