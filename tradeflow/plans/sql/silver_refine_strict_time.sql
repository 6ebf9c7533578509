SELECT key, id, symbol, price, broker, quantity, currency, exchange, strict_micros AS epoch_micros
FROM refined_messages
