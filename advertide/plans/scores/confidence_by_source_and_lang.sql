SELECT
    ['source_lang', 'source', 'lang', 'all'][grouping(app, language) + 1] AS level,
    coalesce(app, '*') AS source,
    coalesce(language, '*') AS lang,
    count(*) AS posts,
    count(*) FILTER (confidence = 0) AS no_intent,
    count(*) FILTER (confidence = 0.5) AS intent_only,
    count(*) FILTER (is_high) AS high_posts,
    avg(confidence) AS mean_confidence,
    max(confidence) AS max_confidence
FROM (
    SELECT coalesce(source, 'unknown') AS app, coalesce(lang, 'unknown') AS language, *
    FROM archive
    WHERE text IS NOT NULL
)
GROUP BY CUBE (app, language)
HAVING count(*) > 0
