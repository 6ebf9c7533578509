WITH dated AS (
    SELECT ("timestamp" AT TIME ZONE 'UTC')::DATE AS record_date,
           CASE WHEN "timestamp" < TIMESTAMPTZ '2025-03-20 00:00:00+00' THEN 1 ELSE 2 END AS committed_by
    FROM raw_messages
), fates AS (
    SELECT *, CASE WHEN record_date < DATE '2025-03-24' THEN committed_by ELSE 3 END AS expired_by FROM dated
)
SELECT expiry, record_date,
       count(*) FILTER (expired_by > expiry) AS kept_rows,
       count(*) FILTER (expired_by = expiry) AS expired_rows,
       (sum(count(*) FILTER (committed_by <= expiry)) OVER (PARTITION BY expiry))::BIGINT AS silver_rows
FROM (SELECT *, unnest([1, 2]) AS expiry FROM fates)
GROUP BY expiry, record_date
