SELECT symbol, currency, hour_start, vwap,
       list_reduce(history, lambda mean, price: 2 / 13 * price + (1 - 2 / 13) * mean) AS fast,
       list_reduce(history, lambda mean, price: 2 / 27 * price + (1 - 2 / 27) * mean) AS slow
FROM (
    SELECT *, list(vwap) OVER (PARTITION BY symbol, currency ORDER BY hour_start) AS history
    FROM (
        SELECT symbol, currency, date_trunc('hour', "timestamp") AS hour_start,
               sum(notional) / sum(quantity) AS vwap
        FROM priced_trades
        GROUP BY ALL
    )
)
