WITH RECURSIVE uses AS (SELECT post_id, unnest(hashtags) AS hashtag FROM archive),
edges AS (
    SELECT a.hashtag, b.hashtag AS neighbour,
        count(*) / sum(count(*)) OVER (PARTITION BY a.hashtag) AS share
    FROM uses AS a JOIN uses AS b ON a.post_id = b.post_id AND a.hashtag <> b.hashtag
    GROUP BY a.hashtag, b.hashtag
),
nodes AS (
    SELECT hashtag, neighbours,
        coalesce(is_anchor / nullif(sum(is_anchor) OVER (), 0), 1 / count(*) OVER ()) AS base
    FROM (
        SELECT hashtag, count(*) AS neighbours,
            (hashtag IN ('jobopening', 'job', 'hiring', 'recruit'))::INT AS is_anchor
        FROM edges
        GROUP BY hashtag
    )
),
walk (step, hashtag, score) AS (
    SELECT 0, hashtag, base FROM nodes
    UNION ALL
    SELECT step + 1, neighbour, 0.15 * base + 0.85 * sum(score * share)
    FROM walk JOIN edges USING (hashtag) JOIN nodes ON nodes.hashtag = neighbour
    WHERE step < 20
    GROUP BY step, neighbour, base
)
SELECT hashtag, neighbours, score FROM walk JOIN nodes USING (hashtag) WHERE step = 20
