SELECT
    id, count(*) AS copies, count(DISTINCT value) AS payloads, count(DISTINCT text) AS texts,
    count(DISTINCT msg_partition) AS partitions,
    min(sent_at) AS first_seen, max(sent_at) AS last_seen
FROM records
WHERE id IS NOT NULL
GROUP BY id
HAVING copies > 1
