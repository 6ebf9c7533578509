WITH centred AS (
    SELECT *, median(price) OVER day AS median_price
    FROM priced_trades
    WINDOW day AS (PARTITION BY symbol, currency, trade_date)
    QUALIFY count(*) OVER day >= 5
)
SELECT id, symbol, price, broker, quantity, currency, exchange, "timestamp", median_price,
       median(abs(price - median_price)) OVER (PARTITION BY symbol, currency, trade_date) AS mad,
       (price - median_price) / (1.4826::DOUBLE * mad) AS score
FROM centred
QUALIFY mad > 0 AND abs(score) > 5
