WITH RECURSIVE spellings AS (
    SELECT broker, count(*) AS trades,
           trim(regexp_replace(lower(nfc_normalize(broker)), '[ \t\n\r\x{A0}]+', ' ', 'g'), ' ') AS form
    FROM gold_trades
    WHERE form <> ''
    GROUP BY broker
), shortened AS (
    SELECT form, place, left(form, place - 1) || substr(form, place + 1) AS rest
    FROM (SELECT DISTINCT form, unnest(generate_series(1, length(form))) AS place FROM spellings)
), links AS (
    SELECT a.form AS a, b.form AS b FROM shortened AS a JOIN shortened AS b USING (place, rest)
    UNION
    SELECT unnest([form, rest]), unnest([rest, form])
    FROM shortened
    WHERE rest IN (SELECT form FROM spellings)
), reachable AS (
    SELECT form, form AS other FROM spellings
    UNION
    SELECT form, b FROM reachable JOIN links ON a = other
)
SELECT broker, trades,
       first(broker) OVER (PARTITION BY firm ORDER BY trades DESC, broker) AS canonical_broker,
       count(*) OVER (PARTITION BY firm) AS spellings
FROM spellings
JOIN (SELECT form, min(other) AS firm FROM reachable GROUP BY form) USING (form)
