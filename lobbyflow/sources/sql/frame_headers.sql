SELECT DISTINCT frame_id, appended_at, if(unsigned < 2147483648, unsigned, unsigned - 4294967296) AS schema_id
FROM (
    SELECT *, try_cast('0x' || hex(payload)[3:10] AS BIGINT) AS unsigned
    FROM wire_frames
    WHERE octet_length(payload) >= 5 AND hex(payload)[1:2] = '00'
)
