SELECT "timestamp"::DATE AS trade_date, count(*) AS trades, count(DISTINCT symbol) AS symbols,
       sum(quantity) AS total_quantity, min(price) AS min_price, max(price) AS max_price
FROM refined_messages
GROUP BY ALL
