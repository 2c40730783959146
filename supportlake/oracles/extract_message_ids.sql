WITH m AS (SELECT DISTINCT ON (request_id) request_id, text FROM support_messages WHERE text IS NOT NULL),
a AS (
  SELECT request_id,
         list_transform(regexp_extract_all(text, '(?:^|[^A-Za-z0-9])(?i:ord)(?:-| )([0-9]+)', 1),
                        lambda d: 'ORD-' || d) AS o,
         list_transform(regexp_extract_all(text, '(?:^|[^A-Za-z0-9])(?i:prod)(?:-| )([0-9]{3,})', 1),
                        lambda d: 'PROD-' || d) AS p,
         list_transform(regexp_extract_all(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}'),
                        lambda e: lower(e)) AS e
  FROM m)
SELECT request_id,
       list_filter(o, lambda x, i: list_position(o, x) = i) AS order_ids,
       list_filter(p, lambda x, i: list_position(p, x) = i) AS product_ids,
       list_filter(e, lambda x, i: list_position(e, x) = i) AS emails
FROM a
