SELECT msg_partition, msg_offset, unnest(split(keywords, ',')) AS keyword FROM records
