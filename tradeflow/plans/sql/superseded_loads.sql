WITH cells AS (
    SELECT load_id, struct_pack(id, symbol, price, broker, quantity, currency, exchange, "timestamp") AS trade,
           count(*) AS copies, min(loaded_at) AS loaded_at,
           bool_or(coalesce(id, price, quantity) IS NOT NULL OR "timestamp" IS NOT NULL
                   OR coalesce(symbol, broker, currency, exchange) IS NOT NULL) AS telling
    FROM loaded_trades
    GROUP BY 1, 2
), loads AS (
    SELECT load_id, timezone('UTC', min(loaded_at)) AS loaded_at, sum(copies)::BIGINT AS row_count
    FROM cells
    GROUP BY load_id
    HAVING bool_or(telling)
), shared AS (
    SELECT earlier.load_id, later.load_id AS holder, sum(least(earlier.copies, later.copies)) AS row_count
    FROM cells AS earlier
    JOIN cells AS later ON earlier.trade IS NOT DISTINCT FROM later.trade AND later.load_id > earlier.load_id
    GROUP BY 1, 2
)
SELECT load_id, loaded_at, loads.row_count, max(holder) AS superseded_by
FROM loads
JOIN shared USING (load_id, row_count)
GROUP BY ALL
