SELECT DISTINCT topic, "partition", "offset" AS source_offset,
       dense_rank() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS new_offset,
       key, value, "timestamp"
FROM raw_messages
