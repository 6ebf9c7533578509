WITH chosen AS (
    SELECT *,
           translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS field,
           CASE WHEN regexp_full_match(text, '-?\d+') THEN try_cast(text AS INTEGER) END AS whole,
           CASE WHEN regexp_full_match(text, '-?\d+(\.\d+)?') THEN try_cast(text AS DOUBLE)
                ELSE as_double END AS number,
           CASE WHEN epoch >= 100000000000 AND epoch < 100000000000000 THEN (epoch * 1000)::BIGINT
                ELSE lenient_micros END AS micros
    FROM member_values
    QUALIFY row_number() OVER (PARTITION BY row_id, field ORDER BY name = field DESC, place DESC) = 1
), reread AS (
    SELECT row_id,
           max(whole) FILTER (field = 'id') AS id,
           trim(max(text) FILTER (field = 'symbol'), ' ') AS symbol,
           max(coalesce(round(try_cast(number::VARCHAR AS DECIMAL(38, 20)), 2)::VARCHAR::DOUBLE, number))
               FILTER (field = 'price') AS price,
           trim(max(text) FILTER (field = 'broker'), ' ') AS broker,
           max(number) FILTER (field = 'quantity') AS quantity,
           trim(max(text) FILTER (field = 'currency'), ' ') AS currency,
           trim(max(text) FILTER (field = 'exchange'), ' ') AS exchange,
           make_timestamp(max(micros) FILTER (field = 'timestamp')) AS "timestamp"
    FROM chosen
    GROUP BY row_id
)
SELECT topic, "partition", "offset", r.* EXCLUDE (row_id),
       list_sum([
           s.id IS NULL AND r.id IS NOT NULL,
           s.symbol IS NULL AND r.symbol IS NOT NULL,
           s.price IS NULL AND r.price IS NOT NULL,
           s.broker IS NULL AND r.broker IS NOT NULL,
           s.quantity IS NULL AND r.quantity IS NOT NULL,
           s.currency IS NULL AND r.currency IS NOT NULL,
           s.exchange IS NULL AND r.exchange IS NOT NULL,
           s."timestamp" IS NULL AND r."timestamp" IS NOT NULL]::INTEGER[])::INTEGER AS recovered_fields
FROM refined_once AS s
JOIN reread AS r USING (row_id)
WHERE recovered_fields > 0
