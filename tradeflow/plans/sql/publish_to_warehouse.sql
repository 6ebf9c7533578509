SELECT id, trim(symbol, ' ') AS symbol,
       CASE WHEN isfinite(price) THEN
           coalesce(round(try_cast(price::VARCHAR AS DECIMAL(38, 20)), 2)::VARCHAR::DOUBLE, price)
       END AS price,
       trim(broker, ' ') AS broker, quantity::DOUBLE AS quantity,
       trim(currency, ' ') AS currency, trim(exchange, ' ') AS exchange, "timestamp"
FROM outbound_trades
