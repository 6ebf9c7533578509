-- The refined messages without redeliveries.
SELECT DISTINCT ON (topic, "partition", "offset") *
FROM refined_messages
ORDER BY row_id
