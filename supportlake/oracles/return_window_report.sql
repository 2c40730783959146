WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY product_id ASC NULLS LAST, status ASC NULLS LAST,
         expected_delivery ASC NULLS LAST) AS rn
  FROM shop_orders),
c AS (SELECT product_id, min(category) AS category FROM shop_products GROUP BY product_id),
d AS (
  SELECT o.order_id, c.category,
         CASE WHEN regexp_full_match(o.expected_delivery, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(o.expected_delivery, '%Y-%m-%d') AS DATE) END AS delivered_on
  FROM o LEFT JOIN c ON c.product_id = o.product_id
  WHERE o.rn = 1 AND o.status = 'Delivered'),
w AS (SELECT *, CASE WHEN category IN ('Laptops', 'Tablets') THEN 15 ELSE 10 END AS win,
             CAST(DATE '2026-06-30' - delivered_on AS INTEGER) AS age FROM d)
SELECT order_id, category, delivered_on,
       CASE WHEN category IS NULL OR delivered_on IS NULL THEN 'undetermined'
            WHEN age <= win THEN 'eligible' ELSE 'expired' END AS verdict,
       CASE WHEN category IS NOT NULL AND delivered_on IS NOT NULL AND age <= win THEN win - age END AS days_left
FROM w
