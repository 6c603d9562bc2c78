-- True while each date's files fit the target size.
SELECT event_time::DATE AS event_date,
    count(*) FILTER (sent_at::DATE < (SELECT max(sent_at)::DATE FROM records)) AS compacted_rows,
    least(compacted_rows, 1) AS compacted_files,
    count(*) AS final_rows,
    sum(strlen(value))::BIGINT AS final_bytes
FROM records
WHERE text IS NOT NULL
GROUP BY event_date
