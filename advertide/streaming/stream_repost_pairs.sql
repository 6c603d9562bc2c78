SELECT
    original.post_id AS original_id,
    repost.post_id AS repost_id,
    original.author_id AS original_author_id,
    repost.author_id AS repost_author_id,
    (epoch_us(repost.created_at) - epoch_us(original.created_at)) / 1e6 AS delay_seconds
FROM adverts AS original
JOIN archive AS repost ON original.text = repost.text[strpos(repost.text, ': ') + 2:]
WHERE NOT original.is_repost AND repost.is_repost AND contains(repost.text, ': ')
    AND delay_seconds BETWEEN 0 AND 3600
