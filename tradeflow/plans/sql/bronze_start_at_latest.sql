SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM raw_messages
QUALIFY coalesce(
    "offset" > max("offset") FILTER ("timestamp" < TIMESTAMPTZ '2025-03-20 00:00:00+00')
               OVER (PARTITION BY topic, "partition"),
    true)
