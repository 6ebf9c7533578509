-- Each message with its trade fields, uncleaned.
SELECT *
FROM message_objects
LEFT JOIN (
    SELECT row_id,
           max(as_integer) FILTER (name = 'id') AS id,
           max(text) FILTER (name = 'symbol') AS symbol,
           max(as_double) FILTER (name = 'price') AS price,
           max(text) FILTER (name = 'broker') AS broker,
           max(as_double) FILTER (name = 'quantity') AS quantity,
           max(text) FILTER (name = 'currency') AS currency,
           max(text) FILTER (name = 'exchange') AS exchange,
           make_timestamp(max(lenient_micros) FILTER (name = 'timestamp')) AS "timestamp",
           max(strict_micros) FILTER (name = 'timestamp') AS strict_micros,
           bool_or(json_type <> 'null' AND (
               name = 'id' AND as_integer IS NULL
               OR name IN ('price', 'quantity') AND as_double IS NULL)) AS is_mistyped
    FROM member_values
    GROUP BY row_id
) USING (row_id)
