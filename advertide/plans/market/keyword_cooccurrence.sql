WITH mentions AS (
    SELECT *, count(*) OVER (PARTITION BY keyword) AS posts
    FROM (SELECT post_id, unnest(topics) AS keyword FROM adverts)
)
SELECT
    a.keyword AS keyword_a, b.keyword AS keyword_b,
    count(*) AS posts_both, a.posts AS posts_a, b.posts AS posts_b,
    count(*) * (SELECT count(*) FROM adverts) / (a.posts * b.posts) AS lift
FROM mentions AS a JOIN mentions AS b ON a.post_id = b.post_id AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword, a.posts, b.posts
