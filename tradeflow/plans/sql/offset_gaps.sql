SELECT topic, "partition",
       lag("offset") OVER log + 1 AS first_missing,
       "offset" - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing,
       lag("timestamp") OVER log AS time_before,
       "timestamp" AS time_after
FROM raw_messages
WINDOW log AS (PARTITION BY topic, "partition" ORDER BY "offset")
QUALIFY missing > 0
