-- The last value under each top-level name of each payload.
SELECT row_id, member.key AS name, member.id AS place, member.value ->> '$' AS text,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN lower(member.type)
            WHEN regexp_full_match(text, '-?\d+') THEN 'integer'
            ELSE 'float' END AS json_type
FROM message_objects, json_each(object) AS member
QUALIFY place = max(place) OVER (PARTITION BY row_id, name)
