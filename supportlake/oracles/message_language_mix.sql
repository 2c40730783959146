WITH m AS (SELECT DISTINCT ON (request_id) request_id, ts, text FROM support_messages),
s AS (SELECT CAST(ts AS DATE) AS day,
             coalesce(regexp_matches(text, '[\x{0900}-\x{097F}]'), false) AS dev,
             coalesce(regexp_matches(text, '[A-Za-z]'), false) AS lat FROM m)
SELECT day, CASE WHEN dev AND lat THEN 'mixed' WHEN dev THEN 'devanagari' WHEN lat THEN 'latin' ELSE 'none' END
         AS script, count(*) AS messages
FROM s GROUP BY ALL
