SELECT topic, "partition", "offset",
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN encode(value_text) <> value THEN 'not_utf8'
            WHEN object IS NULL THEN 'not_object'
            WHEN first_null IS NOT NULL THEN 'bad_field'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'bad_field' THEN first_null END AS field
FROM (
    SELECT *, CASE WHEN id IS NULL THEN 'id'
                   WHEN symbol IS NULL THEN 'symbol'
                   WHEN price IS NULL THEN 'price'
                   WHEN broker IS NULL THEN 'broker'
                   WHEN quantity IS NULL THEN 'quantity'
                   WHEN currency IS NULL THEN 'currency'
                   WHEN exchange IS NULL THEN 'exchange'
                   WHEN "timestamp" IS NULL THEN 'timestamp' END AS first_null
    FROM parsed_messages
)
