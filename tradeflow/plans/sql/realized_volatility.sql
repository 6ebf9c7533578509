WITH closes AS (
    SELECT symbol, currency, trade_date, time_bucket(INTERVAL 5 MINUTE, "timestamp") AS slot,
           last(price ORDER BY "timestamp", id NULLS FIRST, price) AS close
    FROM priced_trades
    GROUP BY ALL
)
SELECT symbol, currency, trade_date, count(*) AS return_count, sqrt(sum(step * step)) AS volatility
FROM (
    SELECT *, ln(close / lag(close) OVER (PARTITION BY symbol, currency, trade_date ORDER BY slot)) AS step
    FROM closes
)
WHERE step IS NOT NULL
GROUP BY ALL
