SELECT symbol, currency, exchange, "timestamp", id, price, quantity, broker
FROM silver_trades
WHERE symbol IS NOT NULL AND currency IS NOT NULL AND exchange IS NOT NULL AND "timestamp" IS NOT NULL
  AND isfinite(price) AND price > 0
QUALIFY row_number() OVER (
    PARTITION BY symbol, currency, exchange
    ORDER BY "timestamp" DESC, id DESC NULLS LAST, price DESC, quantity DESC NULLS LAST,
             broker DESC NULLS LAST) = 1
