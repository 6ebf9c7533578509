SELECT topic, "partition", "offset", symbol, currency, price,
       lag("offset") OVER sent AS previous_offset, lag(price) OVER sent AS previous_price,
       price / previous_price AS ratio
FROM refined_once
WHERE symbol IS NOT NULL AND currency IS NOT NULL AND isfinite(price) AND price > 0
WINDOW sent AS (PARTITION BY topic, "partition", symbol, currency ORDER BY "offset")
QUALIFY ratio > 1.05::DOUBLE OR ratio < 0.95::DOUBLE
