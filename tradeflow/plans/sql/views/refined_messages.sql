-- Each message with its silver columns. Prices are rounded on their decimal text.
SELECT * REPLACE (
    trim(key_text, ' ') AS key,
    trim(symbol, ' ') AS symbol,
    coalesce(round(try_cast(price::VARCHAR AS DECIMAL(38, 20)), 2)::VARCHAR::DOUBLE, price) AS price,
    trim(broker, ' ') AS broker,
    trim(currency, ' ') AS currency,
    trim(exchange, ' ') AS exchange)
FROM parsed_messages
