SELECT msg_partition, msg_offset, sent_time AS created_at, event_time FROM records
