WITH per_key AS (
    SELECT topic, "partition", key, key_text, count(*) AS n, sum(copies - 1) AS extra,
           sum(octet_length(value)) AS bytes
    FROM (
        SELECT topic, "partition", "offset", key, key_text, value, count(*) AS copies
        FROM message_text
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT topic, "partition", sum(n)::BIGINT AS messages, sum(extra)::BIGINT AS redelivered,
       coalesce(sum(bytes), 0)::BIGINT AS value_bytes, count(key) AS distinct_keys,
       first(key_text ORDER BY n DESC, key) FILTER (key IS NOT NULL) AS top_key,
       coalesce(max(n) FILTER (key IS NOT NULL), 0) AS top_key_messages,
       sum(n) / sum(sum(n)) OVER (PARTITION BY topic) AS topic_share
FROM per_key
GROUP BY topic, "partition"
