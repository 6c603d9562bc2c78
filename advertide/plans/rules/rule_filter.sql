SELECT post_id, author_id, created_at, rule_tags FROM selected
