WITH RECURSIVE uses AS (
    SELECT DISTINCT author_id, unnest(links) AS link
    FROM adverts
    WHERE NOT is_repost AND author_id IS NOT NULL
),
members (author_id, network_id) USING KEY (author_id) AS (
    SELECT DISTINCT author_id, author_id FROM uses
    UNION ALL
    SELECT known.author_id, min(offer)
    FROM (
        SELECT link, min(network_id) AS offer FROM members JOIN uses USING (author_id) GROUP BY link
    )
    JOIN uses USING (link)
    JOIN recurring.members AS known USING (author_id)
    WHERE offer < known.network_id
    GROUP BY known.author_id
)
SELECT author_id, network_id, network_authors, network_links
FROM members JOIN (
    SELECT network_id, count(DISTINCT author_id) AS network_authors,
        count(DISTINCT link) AS network_links
    FROM members JOIN uses USING (author_id)
    GROUP BY network_id
) USING (network_id)
