WITH RECURSIVE links AS (
    SELECT currency, unnest([symbol_a, symbol_b]) AS a, unnest([symbol_b, symbol_a]) AS b
    FROM symbol_pairs
    WHERE common_days >= 20 AND correlation >= 0.7
), reachable AS (
    SELECT currency, symbol, symbol AS other FROM priced_trades
    UNION
    SELECT links.currency, symbol, b FROM reachable JOIN links ON links.currency = reachable.currency AND a = other
)
SELECT currency, symbol, min(other) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.currency = reachable.currency AND a = symbol) AS links
FROM reachable
GROUP BY currency, symbol
