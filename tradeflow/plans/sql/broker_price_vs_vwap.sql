SELECT broker, currency, count(*) AS trades, sum(notional) AS notional,
       sum(vwap * quantity) AS benchmark_notional, sum(notional) / sum(vwap * quantity) AS price_ratio
FROM (
    SELECT *, sum(notional) OVER market / sum(quantity) OVER market AS vwap
    FROM priced_trades
    WINDOW market AS (PARTITION BY symbol, currency, trade_date)
)
GROUP BY ALL
