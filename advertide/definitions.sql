WITH
-- The shared vocabulary of all statements. DuckDB lower-cases letter by letter, so the two
-- letters with special rules, dotted capital I and final sigma, are replaced beforehand.
standard AS (
    SELECT
        ['job opening', 'hiring', 'recruitment', 'looking for', '#jobopening', '#job', '#hiring',
         '#recruit'] AS intent_terms,
        ['developer', 'tester', 'devops', 'software', 'hardware', 'python', '.net', 'java', 'react',
         'angular', 'frontend', 'backend', 'web develop', 'chip design', 'vlsi', 'data science',
         'data engineer', 'ci/cd', 'spark', 'apache', 'kafka', 'aws', 'azure', 'cloud', 'database',
         'oracle', 'google', 'microsoft', 'macos', 'windows', 'linux', 'ml', 'machinelearning',
         'machine learning', 'ai'] AS topic_terms
),
standard_rules (rule_tag, own_terms) AS (
    VALUES
        ('Rule 0', ['engineer', 'developer', 'manager', 'tester', 'devops']),
        ('Rule 1', ['software', 'hardware', 'devops', 'project management']),
        ('Rule 2', ['data science', 'datascience', 'data engineer', 'dataengineer', 'ai', 'cloud',
                    'ml', 'machine learning', 'machinelearning', 'big data', 'bigdata'])
),

-- Payloads, from the topic and from the raw feed.
payloads AS NOT MATERIALIZED (
    SELECT 'topic' AS kind, msg_partition, msg_offset, msg_time, decode(msg_value) AS value
    FROM topic_records
    UNION ALL BY NAME
    SELECT 'feed' AS kind, line_id, connection_id, received_at, try(decode(line_bytes)) AS value
    FROM feed_lines
),
parsed AS NOT MATERIALIZED (
    SELECT
        *,
        payload ->> '$.data.id' AS id,
        payload ->> '$.data.text' AS text,
        payload ->> '$.data.author_id' AS author,
        payload ->> '$.data.created_at' AS sent_time,
        CASE WHEN regexp_full_match(
            sent_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z'
        ) AND sent_time >= '0001' THEN try_cast(sent_time[:19] AS TIMESTAMP) END AS event_time,
        date_trunc('minute', event_time) AS minute,
        make_timestamp(epoch_us(msg_time)) AS sent_at
    FROM (
        SELECT *, CASE WHEN try(json_type(value)) = 'OBJECT' THEN value END AS payload
        FROM payloads
    )
),

-- Distinct posts.
plain_posts AS NOT MATERIALIZED (
    SELECT DISTINCT ON (post_id)
        'post' AS kind,
        * REPLACE (make_timestamp(epoch_us(created_at)) AS created_at),
        coalesce(starts_with(text, 'RT @'), false) AS is_repost,
        list_distinct([lower(replace(
            regexp_replace(h.tag, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i' || chr(775)
        )) FOR h IN entities.hashtags]) AS hashtags,
        [regexp_extract(coalesce(u.unwound_url, u.expanded_url, u.url), '^[^?#]*')
         FOR u IN entities.urls] AS entry_links,
        geo.coordinates.coordinates AS point
    FROM posts
),

-- Any of them, scored.
scored AS NOT MATERIALIZED (
    SELECT
        *,
        len(intents) > 0 AND len(topics) > 0 AS is_high,
        CASE
            WHEN text IS NULL THEN NULL
            WHEN len(intents) = 0 THEN 0
            WHEN len(topics) = 1 THEN 0.6
            ELSE 0.5 + len(topics) / 35
        END::FLOAT AS confidence,
        CASE WHEN text IS NOT NULL THEN coalesce(array_to_string(intents || topics, ','), '') END
            AS keywords
    FROM (
        SELECT
            texts.*,
            [t FOR t IN intent_terms IF contains(lowered, t)] AS intents,
            [t FOR t IN topic_terms IF contains(lowered, t)] AS topics
        FROM (
            SELECT *, lower(replace(
                regexp_replace(text, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i' || chr(775)
            )) AS lowered
            FROM (FROM parsed UNION ALL BY NAME FROM plain_posts)
        ) AS texts, standard
    )
),
records AS (SELECT * EXCLUDE (author_id), author AS author_id FROM scored WHERE kind = 'topic'),
lines AS (FROM scored WHERE kind = 'feed' AND value IS NOT NULL),
archive AS (SELECT *, list_distinct(entry_links) AS links FROM scored WHERE kind = 'post'),
adverts AS (FROM archive WHERE is_high),
located_adverts AS (
    SELECT *, floor(4 * point[1])::INT AS cell_x, floor(4 * point[2])::INT AS cell_y
    FROM adverts
    WHERE len(point) = 2 AND abs(point[1]) <= 180 AND abs(point[2]) <= 90
        AND (point[1] <> 0 OR point[2] <> 0)
),
labelled AS (
    FROM archive JOIN (
        SELECT DISTINCT ON (post_id) post_id, is_job_ad, job_family
        FROM post_labels
        WHERE is_job_ad IS NOT NULL
        ORDER BY labeled_at DESC, label_id DESC
    ) USING (post_id)
    WHERE text IS NOT NULL
),

-- What each of the three counters counts, and their rows.
counted AS NOT MATERIALIZED (
    SELECT kind, sent_at, event_time, minute, unnest(
        [{'counter': 'total', 'keyword': NULL::VARCHAR}]
        || CASE WHEN is_high THEN [{'counter': 'high', 'keyword': NULL}] ELSE [] END
        || coalesce([{'counter': 'keyword', 'keyword': k} FOR k IN split(keywords, ',')], []),
        recursive := true
    )
    FROM scored
    WHERE event_time IS NOT NULL
),
all_counters AS NOT MATERIALIZED (
    SELECT
        kind, counter, minute AS start, minute + INTERVAL 1 MINUTE AS "end", keyword,
        count(*) AS count,
        minute + INTERVAL 2 MINUTE <= max(max(event_time)) OVER (PARTITION BY kind, counter)
            AS is_closed
    FROM counted
    GROUP BY kind, counter, minute, keyword
),
counters AS (FROM all_counters WHERE kind = 'topic'),

-- The total counter when the topic is delivered day by day.
daily_total_counter AS (
    SELECT minute AS start, minute + INTERVAL 1 MINUTE AS "end", count(*) AS count
    FROM (
        SELECT minute, max(event_time) OVER () AS latest, max(event_time) OVER (
            ORDER BY sent_at::DATE RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) AS latest_before
        FROM records
    )
    WHERE minute + INTERVAL 2 MINUTE <= latest
        AND (latest_before IS NULL OR minute + INTERVAL 2 MINUTE > latest_before)
    GROUP BY minute
),

-- Posts that match a standard rule, with the rule's own terms that they have.
rule_matches AS (
    SELECT archive.*, rule_tag, [
        t FOR t IN own_terms IF regexp_matches(lowered, '(^|[^a-z0-9_])' || t || '([^a-z0-9_]|$)')
    ] AS found
    FROM archive, standard_rules
    WHERE lang = 'en' AND NOT is_repost AND len(found) > 0 AND regexp_matches(
        lowered, '(^|[^a-z0-9_])(job opening|hiring|recruitment|looking for)([^a-z0-9_]|$)'
    )
),
selected AS (
    SELECT post_id, author_id, created_at, text,
        string_agg(rule_tag, ',' ORDER BY rule_tag) AS rule_tags
    FROM rule_matches
    GROUP BY ALL
),

wanted_rules AS (
    SELECT account_id, line_no, regexp_replace(
        line_text, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
    ) AS rule_text
    FROM rule_lines
),
watch_lists AS (
    SELECT
        list_name,
        coalesce(list(term ORDER BY place) FILTER (category = 'intent'), []) AS list_intents,
        coalesce(list(term ORDER BY place) FILTER (category = 'topic'), []) AS list_topics
    FROM (
        SELECT list_name, category, min(term_id) AS place, lower(replace(
            regexp_replace(trim(term, ' '), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i' || chr(775)
        )) AS term
        FROM watch_terms
        GROUP BY ALL
    )
    WHERE term <> '' AND NOT contains(term, ',')
    GROUP BY list_name
)
