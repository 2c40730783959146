WITH r AS (SELECT DISTINCT request_id, order_id, as_of FROM lookup_requests WHERE question = 'return_eligibility'),
o AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY product_id ASC NULLS LAST, status ASC NULLS LAST,
         expected_delivery ASC NULLS LAST) AS rn
  FROM shop_orders),
c AS (SELECT product_id, min(category) AS category FROM shop_products GROUP BY product_id),
j AS (
  SELECT r.request_id, r.order_id, o.order_id IS NOT NULL AS found, o.status, o.expected_delivery, c.category,
         CASE WHEN regexp_full_match(o.expected_delivery, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(o.expected_delivery, '%Y-%m-%d') AS DATE) END AS delivered, r.as_of
  FROM r LEFT JOIN o ON o.order_id = r.order_id AND o.rn = 1 LEFT JOIN c ON c.product_id = o.product_id),
w AS (SELECT *, CASE WHEN category IN ('Laptops', 'Tablets') THEN 15 ELSE 10 END AS win,
             CAST(as_of - delivered AS INTEGER) AS age FROM j),
v AS (SELECT *, CASE WHEN NOT found OR status IS NULL THEN 'not_found'
                     WHEN status <> 'Delivered' THEN 'not_delivered'
                     WHEN category IS NULL OR delivered IS NULL THEN 'undetermined'
                     WHEN age <= win THEN 'eligible' ELSE 'expired' END AS verdict FROM w)
SELECT request_id, order_id, verdict, CASE WHEN verdict = 'eligible' THEN win - age END AS days_left,
       CASE verdict
         WHEN 'not_found' THEN 'Order ' || order_id || ' not found.'
         WHEN 'not_delivered' THEN 'Order ' || order_id || ' is currently ' || status
              || '. Return window only starts after delivery.'
         WHEN 'eligible' THEN 'ELIGIBLE for return. ' || CAST(win - age AS VARCHAR)
              || CASE WHEN win = 15 THEN ' days remaining in the 15-day premium electronics return window.'
                      ELSE ' days remaining in the standard 10-day return window.' END
         ELSE 'NOT ELIGIBLE for return. Order delivered on ' || expected_delivery || '. Return window has expired.'
       END AS message
FROM v
