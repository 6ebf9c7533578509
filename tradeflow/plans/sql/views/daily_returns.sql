-- Log returns of the median price from one calendar day to the next.
SELECT symbol, currency, trade_date,
       ln(median(price) / lag(median(price)) OVER history) AS log_return
FROM priced_trades
GROUP BY symbol, currency, trade_date
WINDOW history AS (PARTITION BY symbol, currency ORDER BY trade_date)
QUALIFY lag(trade_date) OVER history = trade_date - 1
