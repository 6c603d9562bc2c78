SELECT msg_partition, msg_offset, id, text, author_id, sent_time AS created_at FROM records
