WITH shares AS (
    SELECT *, volume / sum(volume) OVER (PARTITION BY week_start, exchange) AS share,
           rank() OVER (PARTITION BY week_start, exchange ORDER BY volume DESC)::INTEGER AS volume_rank
    FROM (
        SELECT date_trunc('week', timezone('UTC', "timestamp"))::DATE AS week_start, exchange, broker,
               count(*) AS trades, sum(quantity) AS volume
        FROM gold_trades
        WHERE exchange IS NOT NULL AND broker IS NOT NULL AND "timestamp" IS NOT NULL
          AND isfinite(quantity) AND quantity > 0
        GROUP BY ALL
    )
)
SELECT *
FROM shares
LEFT JOIN (SELECT week_start + 7 AS week_start, exchange, broker, share AS previous_share FROM shares)
    USING (week_start, exchange, broker)
