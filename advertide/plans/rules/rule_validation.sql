SELECT
    account_id,
    count(rule_text) AS rule_count,
    max(length(rule_text))::INT AS longest,
    CASE
        WHEN rule_count = 0 THEN 'no_rules'
        WHEN bool_or(rule_text = '') THEN 'empty_rule'
        WHEN rule_count > 5 THEN 'too_many'
        WHEN longest > 512 THEN 'too_long'
        ELSE 'ok'
    END AS outcome
FROM wanted_rules FULL JOIN (SELECT DISTINCT account_id FROM committed_rules) USING (account_id)
GROUP BY account_id
