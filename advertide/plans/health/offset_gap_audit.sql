SELECT
    msg_partition,
    lag(msg_offset) OVER in_order + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    msg_offset - first_missing AS missing,
    lag(sent_at) OVER in_order AS time_before,
    sent_at AS time_after
FROM records
WINDOW in_order AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
