SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM raw_messages
