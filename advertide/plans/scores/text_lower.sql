SELECT msg_partition, msg_offset, lowered FROM records WHERE text IS NOT NULL
