SELECT currency, symbol_a, symbol_b, common_days, correlation
FROM symbol_pairs
WHERE common_days >= 3
