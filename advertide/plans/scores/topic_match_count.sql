SELECT msg_partition, msg_offset, len(topics)::INT AS topic_count, confidence
FROM records
WHERE text IS NOT NULL
