SELECT broker, symbol, count(*) AS estimated_trades, (sum(count(*)) OVER ())::BIGINT AS total_trades
FROM gold_trades
WHERE broker IS NOT NULL AND symbol IS NOT NULL
GROUP BY broker, symbol
QUALIFY estimated_trades * 500 >= total_trades
