SELECT symbol, currency,
       row_number() OVER (
           PARTITION BY symbol, currency
           ORDER BY notional DESC, "timestamp", id NULLS FIRST, price, quantity,
                    broker NULLS FIRST, exchange NULLS FIRST)::INTEGER AS place,
       notional, id, price, quantity, broker, exchange, "timestamp"
FROM priced_trades
QUALIFY place <= 10
