SELECT sector, window_start, count(*) AS trades, sum(quantity) AS volume, count(DISTINCT symbol) AS symbols
FROM (
    SELECT symbol, quantity,
           time_bucket(INTERVAL 15 MINUTE, timezone('UTC', "timestamp"))
               - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM silver_trades
    WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(quantity) AND quantity > 0
)
LEFT JOIN listings USING (symbol)
GROUP BY ALL
