SELECT id, symbol, trade.currency, "timestamp", quoted_at, rate, price * quantity * rate AS base_notional
FROM gold_trades AS trade
ASOF LEFT JOIN (
    SELECT currency, quoted_at, max(rate) AS rate
    FROM fx_rates
    WHERE isfinite(rate) AND rate > 0
    GROUP BY ALL
) AS quote ON trade.currency = quote.currency AND "timestamp" >= quoted_at
