-- The messages with `object`: the value's text if it is one JSON object.
SELECT *, CASE WHEN try(json_type(value_text)) = 'OBJECT' THEN value_text END AS object
FROM message_text
