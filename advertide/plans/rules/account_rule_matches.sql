WITH clauses AS (
    SELECT DISTINCT rule_id, account_id,
        unnest(regexp_extract_all(rule_text, '\(("[^"]*"|[^")])*\)|"[^"]*"|\S+')) AS clause
    FROM committed_rules
    WHERE regexp_full_match(
        regexp_replace(
            regexp_replace(rule_text, ' +OR +', chr(9), 'g'), '"[^"]+"|[^\s"()]+', 'T', 'g'
        ) || ' ',
        ' *((T|\( *T(\tT)* *\)) +)+'
    )
),
patterns AS (
    SELECT DISTINCT clause, '(^|[^a-z0-9_])(' || array_to_string([
        regexp_escape(lower(trim(t, '"')))
        FOR t IN regexp_extract_all(clause, '"[^"]+"|[^\s"()]+') IF t <> 'OR'
    ], '|') || ')([^a-z0-9_]|$)' AS pattern, [
        lower(trim(t, '"')) FOR t IN regexp_extract_all(clause, '"[^"]+"|[^\s"()]+') IF t <> 'OR'
    ] AS terms
    FROM clauses
),
holding AS (
    SELECT post_id, author_id, clause
    FROM archive, patterns
    WHERE text IS NOT NULL AND CASE
        WHEN clause = '-is:retweet' THEN NOT is_repost
        WHEN starts_with(clause, 'lang:') THEN lang = clause[6:]
        WHEN len([t FOR t IN terms IF contains(lowered, t)]) > 0
            THEN regexp_matches(lowered, pattern)
    END
),
matches AS (
    SELECT rule_id, post_id, author_id, count(*) OVER (PARTITION BY post_id, account_id) AS rules
    FROM holding
    JOIN (SELECT *, count(*) OVER (PARTITION BY rule_id) AS needed FROM clauses) USING (clause)
    GROUP BY rule_id, account_id, post_id, author_id, needed
    HAVING count(*) = needed
)
SELECT
    rule_id, account_id, count(post_id) AS posts, count(DISTINCT author_id) AS authors,
    count(*) FILTER (rules = 1) AS sole_posts
FROM committed_rules LEFT JOIN matches USING (rule_id)
GROUP BY ALL
