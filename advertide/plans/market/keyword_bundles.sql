WITH RECURSIVE baskets AS (SELECT topics, count(*) AS n FROM adverts GROUP BY topics),
bundles (items, posts) AS (
    SELECT []::VARCHAR[], 0::BIGINT
    UNION ALL
    SELECT list_append(items, topic), sum(n)::BIGINT
    FROM bundles, (SELECT *, unnest(topics) AS topic FROM baskets)
    WHERE len(items) < 5 AND topic > coalesce(items[-1], '') AND list_has_all(topics, items)
    GROUP BY items, topic
    HAVING sum(n) >= 5 AND sum(n) * 200 >= (SELECT sum(n) FROM baskets)
)
SELECT
    array_to_string(items, ',') AS bundle, len(items)::INT AS size, posts,
    posts / (SELECT sum(n) FROM baskets) AS support
FROM bundles
WHERE len(items) >= 2
