WITH RECURSIVE dense AS (
    SELECT cell_x, cell_y, count(*) AS posts FROM located_adverts GROUP BY ALL HAVING count(*) >= 3
),
reached (cell_x, cell_y, x, y, n) AS (
    SELECT cell_x, cell_y, cell_x, cell_y, posts FROM dense
    UNION
    SELECT reached.cell_x, reached.cell_y, dense.*
    FROM reached JOIN dense ON abs(dense.cell_x - x) <= 1 AND abs(dense.cell_y - y) <= 1
)
SELECT
    cell_x, cell_y, posts, min(x) AS hotspot_x, first(y ORDER BY x, y) AS hotspot_y,
    count(*) AS hotspot_cells, sum(n)::BIGINT AS hotspot_posts
FROM dense JOIN reached USING (cell_x, cell_y)
GROUP BY cell_x, cell_y, posts
