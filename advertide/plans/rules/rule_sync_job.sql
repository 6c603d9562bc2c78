WITH in_step AS (
    SELECT account_id
    FROM (SELECT account_id, list(rule_text) AS wanted FROM wanted_rules GROUP BY ALL)
    JOIN (SELECT account_id, list(rule_text) AS held FROM committed_rules GROUP BY ALL)
        USING (account_id)
    WHERE len(wanted) = len(held) AND list_has_all(held, wanted)
)
SELECT
    account_id, CASE WHEN account_id IN (FROM in_step) THEN 'keep' ELSE 'delete' END AS action,
    rule_id, NULL::BIGINT AS line_no, rule_text, rule_tag
FROM committed_rules
UNION ALL
SELECT
    account_id, 'add', NULL, line_no, rule_text,
    'Rule ' || (row_number() OVER (PARTITION BY account_id ORDER BY line_no) - 1)
FROM wanted_rules
WHERE account_id NOT IN (FROM in_step)
