SELECT
    rule_id, account_id, rule_tag,
    count(ids) AS messages,
    count(*) FILTER (is_high) AS high_messages,
    count(*) FILTER (len(ids) = 1) AS sole_messages,
    high_messages / nullif(messages, 0) AS high_share
FROM (SELECT rule_id::VARCHAR AS rule_id, account_id, rule_tag FROM committed_rules)
FULL JOIN (
    SELECT *, unnest(ids) AS rule_id
    FROM (
        SELECT is_high, list_distinct(payload ->> '$.matching_rules[*].id') AS ids
        FROM records
        WHERE text IS NOT NULL
    )
) USING (rule_id)
GROUP BY rule_id, account_id, rule_tag
