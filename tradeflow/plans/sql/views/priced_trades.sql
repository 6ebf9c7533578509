-- The gold trades that have an instrument, a time, and a finite, positive price and quantity.
SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp"),
       timezone('UTC', "timestamp")::DATE AS trade_date,
       price * quantity AS notional
FROM gold_trades
WHERE symbol IS NOT NULL AND currency IS NOT NULL AND "timestamp" IS NOT NULL
  AND isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity > 0
