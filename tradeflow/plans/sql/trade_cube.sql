SELECT currency, grouping(trade_date, exchange, broker)::INTEGER AS level, trade_date, exchange, broker,
       count(*) AS trades, count(DISTINCT symbol) AS symbols,
       sum(quantity) AS volume, sum(notional) AS notional
FROM priced_trades
GROUP BY currency, CUBE (trade_date, exchange, broker)
