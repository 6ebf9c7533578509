SELECT exchange, "timestamp" AS silent_from,
       lead("timestamp") OVER (PARTITION BY exchange ORDER BY "timestamp") AS silent_until,
       epoch_us(coalesce(silent_until, max("timestamp") OVER ())) - epoch_us("timestamp") AS silent_micros
FROM silver_trades
WHERE exchange IS NOT NULL AND "timestamp" IS NOT NULL
QUALIFY silent_micros > 7200000000
