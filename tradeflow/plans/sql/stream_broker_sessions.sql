WITH marked AS (
    SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY broker, symbol ORDER BY "timestamp")
                  >= INTERVAL 60 SECOND AS starts_session
    FROM silver_trades
    WHERE broker IS NOT NULL AND symbol IS NOT NULL AND "timestamp" IS NOT NULL
      AND isfinite(quantity) AND quantity > 0
)
SELECT broker, symbol, min("timestamp") AS first_time, max("timestamp") AS last_time,
       count(*) AS trades, sum(quantity) AS volume
FROM (
    SELECT *, count(*) FILTER (starts_session) OVER (PARTITION BY broker, symbol ORDER BY "timestamp") AS session
    FROM marked
)
GROUP BY broker, symbol, session
