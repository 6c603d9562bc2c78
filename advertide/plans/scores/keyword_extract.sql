SELECT msg_partition, msg_offset, keywords FROM records WHERE text IS NOT NULL
