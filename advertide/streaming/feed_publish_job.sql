SELECT line_id, 'job-posts' AS topic, 'tweet' AS key, value FROM lines WHERE value <> ''
