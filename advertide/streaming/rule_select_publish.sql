SELECT
    post_id::VARCHAR AS key, post_id::VARCHAR AS id, text, author_id::VARCHAR AS author_id,
    strftime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ') AS created_at, rule_tags
FROM selected
