SELECT topic, time_bucket(INTERVAL 30 SECOND, record_time) AS interval_start, count(*) AS row_count,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
       count(*) FILTER (key IS NULL) AS null_keys,
       count(*) FILTER (list_bool_and(lacks)) AS unreadable,
       count(*) FILTER (list_bool_or(lacks) AND NOT list_bool_and(lacks)) AS incomplete,
       count(*) FILTER (record_time > "timestamp" + INTERVAL 60 SECOND) AS late
FROM (
    SELECT *, [id IS NULL, symbol IS NULL, price IS NULL, broker IS NULL, quantity IS NULL,
               currency IS NULL, exchange IS NULL, "timestamp" IS NULL] AS lacks
    FROM refined_messages
)
GROUP BY ALL
