WITH s AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_name ASC NULLS LAST,
           category ASC NULLS LAST, brand ASC NULLS LAST, price_inr ASC NULLS LAST, stock_qty ASC NULLS LAST,
           rating ASC NULLS LAST, description ASC NULLS LAST) AS rn
    FROM shop_products) WHERE rn = 1),
l AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY version DESC) AS rn FROM product_changes)
  WHERE rn = 1),
n AS (
  SELECT product_id, product_name, category, brand, price_inr, stock_qty, rating, description
  FROM s WHERE product_id NOT IN (SELECT product_id FROM l)
  UNION ALL
  SELECT product_id, product_name, category, brand, price_inr, stock_qty, rating, description
  FROM l WHERE change_type <> 'delete'),
j AS (
  SELECT coalesce(s.product_id, n.product_id) AS product_id, s.product_id IS NULL AS only_new,
         n.product_id IS NULL AS only_old,
         (s.product_name IS DISTINCT FROM n.product_name OR s.category IS DISTINCT FROM n.category
          OR s.brand IS DISTINCT FROM n.brand OR s.price_inr IS DISTINCT FROM n.price_inr
          OR s.stock_qty IS DISTINCT FROM n.stock_qty OR s.rating IS DISTINCT FROM n.rating
          OR s.description IS DISTINCT FROM n.description) AS differs,
         s.description IS DISTINCT FROM n.description AS text_differs
  FROM s FULL OUTER JOIN n ON s.product_id = n.product_id)
SELECT product_id,
       CASE WHEN only_new THEN 'insert' WHEN only_old THEN 'delete' ELSE 'update' END AS change_type,
       CASE WHEN only_new OR only_old THEN true ELSE text_differs END AS text_changed
FROM j WHERE only_new OR only_old OR differs
