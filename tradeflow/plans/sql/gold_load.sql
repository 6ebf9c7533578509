SELECT id, symbol, price, broker, quantity, currency, exchange, "timestamp"
FROM silver_trades
