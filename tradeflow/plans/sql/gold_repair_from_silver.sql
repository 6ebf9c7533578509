SELECT id, symbol, price, broker, quantity, currency, exchange, "timestamp"
FROM gold_trades
ANTI JOIN (SELECT DISTINCT timezone('UTC', "timestamp")::DATE AS repaired FROM silver_trades)
    ON timezone('UTC', "timestamp")::DATE = repaired
UNION ALL
SELECT id, symbol, price, broker, quantity, currency, exchange, "timestamp"
FROM silver_trades
WHERE "timestamp" IS NOT NULL
