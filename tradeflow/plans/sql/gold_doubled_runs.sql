WITH seconds AS (
    SELECT date_trunc('second', time) AS second, min(time) AS first_time, max(time) AS last_time,
           count(*) AS trades, count(*) FILTER (copies > 1) AS doubled, sum(copies - 1) AS surplus
    FROM (SELECT *, timezone('UTC', "timestamp") AS time, count(*) AS copies FROM gold_trades GROUP BY ALL)
    WHERE time IS NOT NULL
    GROUP BY ALL
)
SELECT min(first_time) AS first_time, max(last_time) AS last_time, sum(trades)::BIGINT AS distinct_trades,
       sum(doubled)::BIGINT AS doubled_trades, sum(surplus)::BIGINT AS surplus_rows,
       max(all_trades) * (max(all_doubled) / max(all_trades)) ** sum(doubled) AS by_chance
FROM (
    SELECT *, count(*) FILTER (2 * doubled < trades) OVER (ORDER BY second) AS run,
           sum(trades) OVER () AS all_trades, sum(doubled) OVER () AS all_doubled
    FROM seconds
)
WHERE 2 * doubled >= trades
GROUP BY run
HAVING sum(doubled) > 1
