SELECT topic, "partition", "offset", record_time, key_text AS key,
       id, symbol, price, broker, quantity, currency, exchange, "timestamp",
       CASE WHEN is_mistyped OR object IS NULL AND regexp_matches(value_text, '[^ \t\n\r]')
            THEN value_text END AS corrupt_record
FROM parsed_messages
