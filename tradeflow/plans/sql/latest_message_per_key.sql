SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM raw_messages
WHERE key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) = 1
    AND value IS NOT NULL
