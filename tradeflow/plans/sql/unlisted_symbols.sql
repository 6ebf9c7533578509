SELECT symbol, count(*) AS trades, min("timestamp") AS first_time, max("timestamp") AS last_time,
       (SELECT min(listings.symbol)
        FROM listings
        WHERE upper(regexp_replace(listings.symbol, '[ \t\n\r\x{A0}]', '', 'g'))
            = upper(regexp_replace(gold_trades.symbol, '[ \t\n\r\x{A0}]', '', 'g'))) AS listed_as
FROM gold_trades
WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM listings)
GROUP BY symbol
