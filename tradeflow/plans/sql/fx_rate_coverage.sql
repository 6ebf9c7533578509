SELECT trade.currency, timezone('UTC', "timestamp")::DATE AS trade_date, count(*) AS trades,
       count(*) - count(quoted_at) AS unquoted,
       count(*) FILTER (epoch_us("timestamp") - epoch_us(quoted_at) > 86400000000) AS stale,
       max(epoch_us("timestamp") - epoch_us(quoted_at)) AS max_age_micros
FROM gold_trades AS trade
ASOF LEFT JOIN (SELECT * FROM fx_rates WHERE isfinite(rate) AND rate > 0) AS quote
    ON trade.currency = quote.currency AND "timestamp" >= quoted_at
GROUP BY ALL
