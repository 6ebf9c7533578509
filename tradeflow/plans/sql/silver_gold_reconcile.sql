SELECT timezone('UTC', "timestamp")::DATE AS trade_date,
       sum(s)::BIGINT AS silver_rows, sum(g)::BIGINT AS gold_rows,
       sum(least(s, g))::BIGINT AS matched_rows,
       sum(greatest(s - g, 0))::BIGINT AS missing_rows,
       sum(CASE WHEN s > 0 THEN greatest(g - s, 0) ELSE 0 END)::BIGINT AS doubled_rows,
       sum(CASE WHEN s = 0 THEN g ELSE 0 END)::BIGINT AS gold_only_rows
FROM (
    SELECT * EXCLUDE (side), count(*) FILTER (side = 'silver') AS s, count(*) FILTER (side = 'gold') AS g
    FROM (
        SELECT * EXCLUDE (key), 'silver' AS side FROM silver_trades
        UNION ALL BY NAME
        SELECT *, 'gold' AS side FROM gold_trades
    )
    GROUP BY ALL
)
GROUP BY ALL
