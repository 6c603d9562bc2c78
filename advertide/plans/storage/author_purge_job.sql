WITH listed AS (
    SELECT author_id::VARCHAR AS author_id
    FROM plain_posts JOIN (
        SELECT DISTINCT ON (post_id) post_id, is_job_ad
        FROM post_labels
        WHERE is_job_ad IS NOT NULL
        ORDER BY labeled_at DESC, label_id DESC
    ) USING (post_id)
    GROUP BY author_id
    HAVING NOT bool_or(is_job_ad)
),
marked AS (
    SELECT minute, text IS NOT NULL AS has_text, is_high, keywords,
        listed.author_id IS NOT NULL AS goes
    FROM records LEFT JOIN listed USING (author_id)
),
entries (output, start, keyword, goes) AS (
    SELECT 'detail', minute, NULL::VARCHAR, goes FROM marked WHERE has_text
    UNION ALL SELECT 'total', minute, NULL, goes FROM marked
    UNION ALL SELECT 'high', minute, NULL, goes FROM marked WHERE is_high
    UNION ALL SELECT 'keyword', minute, unnest(split(keywords, ',')), goes FROM marked
)
SELECT output, start, keyword,
    count(*) FILTER (goes) AS purged, count(*) FILTER (NOT goes) AS remaining
FROM entries
WHERE start IS NOT NULL OR output = 'detail'
GROUP BY ALL
HAVING purged > 0
