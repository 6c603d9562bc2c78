SELECT
    rule_tag,
    term,
    count(post_id) AS posts,
    count(*) FILTER (len(found) = 1) AS sole_posts,
    count(*) FILTER (len(found) = 1 AND rules = 1) AS lost_posts
FROM (SELECT rule_tag, unnest(own_terms) AS term FROM standard_rules)
LEFT JOIN (
    SELECT *, unnest(found) AS term
    FROM (SELECT post_id, rule_tag, found, count(*) OVER (PARTITION BY post_id) AS rules
          FROM rule_matches)
) USING (rule_tag, term)
GROUP BY ALL
