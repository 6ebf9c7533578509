SELECT symbol, currency, trade_date,
       first(price ORDER BY "timestamp", id NULLS FIRST, price) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY "timestamp", id NULLS FIRST, price) AS close,
       count(*) AS trades, sum(quantity) AS volume, sum(notional) AS notional,
       sum(notional) / sum(quantity) AS vwap
FROM priced_trades
GROUP BY ALL
