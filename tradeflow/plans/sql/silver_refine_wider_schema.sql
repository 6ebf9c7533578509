SELECT key, id, symbol, price, broker, quantity, currency, exchange, "timestamp",
       trim(desk, ' ') AS desk,
       odd_lot::BOOLEAN AS odd_lot,
       from_json(fee, '{"id": "INTEGER", "price": "DOUBLE"}') AS fee,
       from_json(tags, '["VARCHAR"]') AS tags
FROM refined_messages
LEFT JOIN (
    SELECT row_id,
           max(text) FILTER (name = 'desk') AS desk,
           max(text) FILTER (name = 'odd_lot' AND json_type = 'boolean') AS odd_lot,
           max(text) FILTER (name = 'fee' AND json_type = 'object') AS fee,
           max(text) FILTER (name = 'tags' AND json_type = 'array') AS tags
    FROM payload_members
    GROUP BY row_id
) USING (row_id)
