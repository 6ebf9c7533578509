WITH cells AS (
    SELECT unnest(['key', 'symbol', 'broker', 'currency', 'exchange']) AS column_name,
           unnest([key, symbol, broker, currency, exchange]) AS text,
           NULL::DOUBLE AS number, true AS is_text
    FROM silver_trades
    UNION ALL
    SELECT unnest(['id', 'price', 'quantity', 'timestamp']), NULL,
           unnest([id, price, quantity, epoch_us("timestamp")]), false
    FROM silver_trades
)
SELECT column_name, count(*) AS row_count, count(*) - count(text) - count(number) AS null_count,
       count(DISTINCT text) + count(DISTINCT number) AS distinct_count,
       CASE WHEN is_text THEN count(*) FILTER (text = '') END AS empty_count,
       CASE WHEN is_text THEN count(*) FILTER (text <> trim(text, E' \t\n\r' || chr(160))) END
           AS padded_count,
       max(length(text))::INTEGER AS max_length,
       min(number) FILTER (isfinite(number)) AS min_value,
       max(number) FILTER (isfinite(number)) AS max_value
FROM cells
GROUP BY column_name, is_text
