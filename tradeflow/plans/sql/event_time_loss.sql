SELECT record_time::DATE AS record_date, count(*) AS row_count,
       count(*) FILTER ("timestamp" IS NOT NULL AND strict_micros IS NOT NULL) AS read_by_both,
       count(*) FILTER ("timestamp" IS NOT NULL AND strict_micros IS NULL) AS lenient_only,
       count(*) FILTER ("timestamp" IS NULL AND strict_micros IS NOT NULL) AS strict_only,
       count(*) FILTER ("timestamp" IS NULL AND strict_micros IS NULL) AS read_by_neither
FROM parsed_messages
GROUP BY ALL
