SELECT symbol, currency, date_trunc('minute', "timestamp") AS minute_start,
       first(price ORDER BY "timestamp", id NULLS FIRST, price) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY "timestamp", id NULLS FIRST, price) AS close,
       count(*) AS trades, sum(quantity) AS volume, sum(price * quantity) / sum(quantity) AS vwap
FROM refined_messages
WHERE symbol IS NOT NULL AND currency IS NOT NULL AND "timestamp" IS NOT NULL
  AND isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity > 0
GROUP BY ALL
