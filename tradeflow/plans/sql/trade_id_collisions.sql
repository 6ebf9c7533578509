SELECT id, count(*) AS row_count,
       count(DISTINCT (symbol, price, broker, quantity, currency, exchange, "timestamp")) AS distinct_trades,
       row_count - distinct_trades AS copies, distinct_trades > 1 AS collides,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM gold_trades
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
