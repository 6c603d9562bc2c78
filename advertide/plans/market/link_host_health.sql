SELECT
    regexp_replace(lower(regexp_extract(link, '://([^/:]*)', 1)), '^www\.', '') AS host,
    count(*) AS entries,
    count(DISTINCT link) AS links,
    count(DISTINCT post_id) AS posts,
    count(DISTINCT post_id) FILTER (is_high) AS high_posts,
    count(entry.status) AS checked,
    avg((entry.status >= 400)::INT) AS broken_share
FROM (SELECT post_id, is_high, unnest(entry_links) AS link, unnest(entities.urls) AS entry
      FROM archive)
WHERE host <> ''
GROUP BY host
