SELECT DISTINCT ON (symbol, currency, "timestamp")
       symbol, currency, "timestamp",
       count(*) OVER recent AS trades, sum(quantity) OVER recent AS volume,
       sum(notional) OVER recent / sum(quantity) OVER recent AS vwap
FROM priced_trades
WINDOW recent AS (
    PARTITION BY symbol, currency ORDER BY epoch_us("timestamp")
    RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW)
