SELECT line_id, received_at,
       floor(epoch_us(received_at) / 1000)::BIGINT AS received_ms,
       regexp_replace(line, '\r\z', '') AS line
FROM socket_lines
