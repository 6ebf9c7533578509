WITH arrivals AS (
    SELECT unnest([1, 2, 3, 4]) AS run,
           unnest([0, count(*) FILTER (is_early), 0, count(*) FILTER (NOT is_early)]) AS added_rows
    FROM (SELECT "timestamp" < TIMESTAMPTZ '2025-03-24 00:00:00+00' AS is_early FROM raw_messages)
)
SELECT run, unnest(['bronze', 'silver', 'gold']) AS layer, added_rows,
       (sum(added_rows) OVER (ORDER BY run))::BIGINT AS total_rows
FROM arrivals
