SELECT name AS field, json_type,
       name IN ('id', 'symbol', 'price', 'broker', 'quantity', 'currency', 'exchange', 'timestamp')
           AS declared,
       count(DISTINCT (topic, "partition", "offset")) AS messages,
       min(record_time) AS first_seen, max(record_time) AS last_seen
FROM message_text
JOIN payload_members USING (row_id)
GROUP BY ALL
