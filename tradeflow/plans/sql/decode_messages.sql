SELECT topic, "partition", "offset", key_text, value_text,
       octet_length(value)::INTEGER AS value_bytes,
       encode(value_text) = value AS value_is_utf8
FROM message_text
