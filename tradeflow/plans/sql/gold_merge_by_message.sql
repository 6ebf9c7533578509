SELECT topic, "partition", "offset",
       id, symbol, price, broker, quantity, currency, exchange, "timestamp"
FROM refined_once
