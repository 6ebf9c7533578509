SELECT topic, date_trunc('hour', record_time) AS record_hour, count(*) AS messages,
       count(delay) AS timed, count(*) FILTER (delay < 0) AS ahead,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) * 50 + 99) // 100] AS p50_micros,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) * 99 + 99) // 100] AS p99_micros,
       max(delay) AS max_micros
FROM (SELECT *, epoch_us(record_time) - epoch_us("timestamp") AS delay FROM refined_once)
GROUP BY ALL
