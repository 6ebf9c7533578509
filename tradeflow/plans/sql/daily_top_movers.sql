WITH closes AS (
    SELECT symbol, currency, trade_date, last(price ORDER BY "timestamp", id NULLS FIRST, price) AS close
    FROM priced_trades
    GROUP BY ALL
), moves AS (
    SELECT *, lag(close) OVER (PARTITION BY symbol, currency ORDER BY trade_date) AS previous_close,
           close / previous_close AS ratio,
           CASE WHEN ratio > 1 THEN 'up' WHEN ratio < 1 THEN 'down' END AS direction
    FROM closes
)
SELECT trade_date, currency, direction,
       row_number() OVER (
           PARTITION BY trade_date, currency, direction
           ORDER BY CASE direction WHEN 'up' THEN -ratio ELSE ratio END, symbol)::INTEGER AS place,
       symbol, issuer, sector, close, previous_close, ratio
FROM moves
LEFT JOIN listings USING (symbol)
WHERE direction IS NOT NULL
QUALIFY place <= 5
