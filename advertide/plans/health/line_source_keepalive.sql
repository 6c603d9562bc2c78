SELECT line_id, connection_id, make_timestamp(epoch_us(received_at)) AS received_at, value
FROM lines
WHERE value <> ''
