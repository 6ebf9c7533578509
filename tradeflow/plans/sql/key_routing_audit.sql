SELECT topic, symbol, sum(n)::BIGINT AS messages, count(*) AS partitions_used,
       first("partition" ORDER BY n DESC, "partition") AS home_partition,
       (sum(n) - max(n))::BIGINT AS stray_messages,
       sum(keyless)::BIGINT AS null_keys, sum(miskeyed)::BIGINT AS wrong_keys
FROM (
    SELECT topic, symbol, "partition", count(*) AS n,
           count(*) FILTER (key IS NULL) AS keyless, count(*) FILTER (key <> symbol) AS miskeyed
    FROM refined_once
    WHERE symbol IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
