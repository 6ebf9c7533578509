-- Every two symbols of a currency that have a return on the same day.
SELECT currency, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common_days,
       CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
            THEN corr(a.log_return, b.log_return) END AS correlation
FROM daily_returns AS a
JOIN daily_returns AS b USING (currency, trade_date)
WHERE a.symbol < b.symbol
GROUP BY ALL
