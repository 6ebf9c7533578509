SELECT a.symbol, a.currency, a.exchange AS exchange_a, b.exchange AS exchange_b,
       count(*) AS pairs, count(*) FILTER (a.price > b.price) AS a_higher,
       avg(abs(a.price - b.price) / least(a.price, b.price)) AS mean_gap,
       max(abs(a.price - b.price) / least(a.price, b.price)) AS max_gap
FROM (SELECT *, epoch_us("timestamp") // 1000000 + unnest([-1, 0, 1]) AS near FROM priced_trades) AS a
JOIN priced_trades AS b
    ON a.symbol = b.symbol AND a.currency = b.currency AND near = epoch_us(b."timestamp") // 1000000
WHERE a.exchange < b.exchange AND abs(epoch_us(a."timestamp") - epoch_us(b."timestamp")) <= 1000000
GROUP BY ALL
