WITH taken AS (
    SELECT msg_partition, msg_offset, payload, sent_at::DATE AS day,
        count(*) OVER (PARTITION BY day) AS day_records
    FROM records
    WHERE payload IS NOT NULL
),
members AS (
    SELECT taken.*, member.key AS path, member.type FROM taken, json_each(payload) AS member
    UNION ALL
    SELECT taken.*, 'data.' || member.key, member.type
    FROM taken, json_each(payload, '$.data') AS member
    WHERE json_type(payload, '$.data') = 'OBJECT'
)
SELECT
    day,
    path,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(type)
        ELSE 'number'
    END AS json_type,
    count(DISTINCT (msg_partition, msg_offset)) AS records,
    count(DISTINCT (msg_partition, msg_offset)) / day_records AS share
FROM members
GROUP BY day, path, json_type, day_records
