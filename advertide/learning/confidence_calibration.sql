WITH scores AS (
    SELECT round(confidence::DOUBLE * 1000)::INT AS score, count(*) AS posts,
        count(*) FILTER (is_job_ad) AS adverts
    FROM labelled
    GROUP BY score
),
ranges AS (
    SELECT low.score AS low, high.score AS high, sum(inside.adverts) / sum(inside.posts) AS share
    FROM scores AS low, scores AS high, scores AS inside
    WHERE inside.score BETWEEN low.score AND high.score
    GROUP BY ALL
)
SELECT score, posts, adverts, max(lowest) AS probability
FROM (
    SELECT score, posts, adverts, low, min(share) AS lowest
    FROM scores JOIN ranges ON score BETWEEN low AND high
    GROUP BY ALL
)
GROUP BY ALL
