SELECT
    cell_x, cell_y, keyword, count(*) AS posts, cell_posts,
    count(*) / cell_posts / (sum(count(*)) OVER (PARTITION BY keyword) / taken) AS concentration
FROM (
    SELECT *, unnest(topics) AS keyword
    FROM (
        SELECT cell_x, cell_y, topics, count(*) OVER () AS taken,
            count(*) OVER (PARTITION BY cell_x, cell_y) AS cell_posts
        FROM located_adverts
    )
)
GROUP BY cell_x, cell_y, keyword, cell_posts, taken
