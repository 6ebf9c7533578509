-- The raw messages, numbered, with key and value as text. In the hexadecimal form of the bytes,
-- each match is one valid UTF-8 sequence or one maximal invalid one, which becomes U+FFFD.
SELECT * EXCLUDE (texts), texts[1] AS key_text, texts[2] AS value_text
FROM (
    SELECT row_number() OVER (ORDER BY topic, "partition", "offset") AS row_id,
           * EXCLUDE ("timestamp"),
           timezone('UTC', "timestamp") AS record_time,
           list_transform([key, value], lambda bytes: coalesce(
               try(decode(bytes)),
               array_to_string(list_transform(
                   regexp_extract_all(hex(bytes),
                       '(?:C[2-9A-F]|D.)[89AB].'
                       || '|(?:E0[AB].|ED[89].|E[1-9A-CEF][89AB].)(?:[89AB].)?'
                       || '|(?:F0[9AB].|F48.|F[1-3][89AB].)(?:[89AB].){0,2}|..'),
                   lambda part: coalesce(try(decode(unhex(part))), chr(65533))), ''))) AS texts
    FROM raw_messages
)
