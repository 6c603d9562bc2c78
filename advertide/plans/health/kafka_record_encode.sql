SELECT line_id, 'job-posts' AS topic, id AS key, strlen(value)::INT AS value_bytes
FROM lines
WHERE value <> ''
