SELECT topic, readable,
       list_min([(10 ** n)::BIGINT FOR n IN range(14) IF 10 ** (n + 6) > micros]) AS within_seconds,
       count(DISTINCT (key, value)) AS contents, count(*) AS resends
FROM (
    SELECT *, epoch_us(record_time) - epoch_us(min(record_time) OVER copies) AS micros
    FROM (
        SELECT DISTINCT topic, "partition", "offset", record_time, key, value,
               coalesce(id, price, quantity) IS NOT NULL OR "timestamp" IS NOT NULL
               OR coalesce(symbol, broker, currency, exchange) IS NOT NULL AS readable
        FROM parsed_messages
    )
    WINDOW copies AS (PARTITION BY topic, key, value ORDER BY record_time)
    QUALIFY row_number() OVER copies > 1
)
GROUP BY 1, 2, 3
