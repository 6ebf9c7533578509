WITH hours AS (
    SELECT symbol, currency, date_trunc('hour', "timestamp") AS traded_hour,
           count(*) AS trades, sum(quantity) AS volume,
           last(price ORDER BY "timestamp", id NULLS FIRST, price) AS last_price,
           max("timestamp") AS last_time
    FROM priced_trades
    GROUP BY ALL
), spans AS (
    SELECT *, lead(traded_hour, 1, traded_hour + INTERVAL 1 HOUR)
                  OVER (PARTITION BY symbol, currency ORDER BY traded_hour) AS next_hour
    FROM hours
)
SELECT symbol, currency, hour_start,
       CASE WHEN hour_start = traded_hour THEN trades ELSE 0 END AS trades,
       CASE WHEN hour_start = traded_hour THEN volume ELSE 0 END AS volume,
       last_price, last_time
FROM (
    SELECT *, unnest(range(traded_hour, least(next_hour, traded_hour + INTERVAL 25 HOUR), INTERVAL 1 HOUR))
                  AS hour_start
    FROM spans
)
