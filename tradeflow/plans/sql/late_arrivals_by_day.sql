SELECT topic, "timestamp"::DATE AS trade_date, (record_time::DATE - "timestamp"::DATE)::INTEGER AS days_late,
       count(*) AS messages,
       sum(count(*)) OVER (PARTITION BY topic, trade_date ORDER BY days_late)
           / sum(count(*)) OVER (PARTITION BY topic, trade_date) AS complete_share
FROM refined_once
WHERE "timestamp" IS NOT NULL
GROUP BY topic, trade_date, days_late
