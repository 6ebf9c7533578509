-- Each member read as each type that a field can have.
SELECT *,
       CASE WHEN json_type = 'integer' THEN try_cast(text AS INTEGER) END AS as_integer,
       CASE WHEN json_type IN ('integer', 'float') THEN try_cast(text AS DOUBLE) END AS as_double,
       CASE WHEN regexp_full_match(text, '-?\d+(\.\d+)?([eE][+-]?\d+)?')
            THEN try_cast(text AS DECIMAL(30, 6)) END AS epoch,
       CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d[:.\d]*')
            THEN epoch_us(try_cast(text AS TIMESTAMP))
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d[:.\d]*(Z|[+-][:\d]+)')
            THEN epoch_us(try_cast(text AS TIMESTAMPTZ)) END AS iso_micros,
       CASE WHEN abs(epoch) < 100000000000 THEN (epoch * 1000000)::BIGINT
            ELSE iso_micros END AS lenient_micros,
       CASE WHEN json_type = 'integer' THEN try_cast(epoch * 1000000 AS BIGINT)
            ELSE iso_micros END AS strict_micros
FROM payload_members
