SELECT rule_tags, count(*) AS posts FROM selected GROUP BY rule_tags
