SELECT topic, "partition", key, count(*) AS messages, count(*) FILTER (behind > 0) AS out_of_order,
       max(behind) AS max_behind_micros
FROM (
    SELECT topic, "partition", key,
           epoch_us(max("timestamp") OVER (PARTITION BY topic, "partition", key ORDER BY "offset"))
               - epoch_us("timestamp") AS behind
    FROM refined_once
    WHERE key IS NOT NULL AND "timestamp" IS NOT NULL
)
GROUP BY ALL
