WITH s AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_name ASC NULLS LAST,
           category ASC NULLS LAST, brand ASC NULLS LAST, price_inr ASC NULLS LAST, stock_qty ASC NULLS LAST,
           rating ASC NULLS LAST, description ASC NULLS LAST) AS rn
    FROM shop_products) WHERE rn = 1),
l AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY version DESC) AS rn FROM product_changes)
  WHERE rn = 1)
SELECT product_id, product_name, category, brand, price_inr, stock_qty, rating, description
FROM s WHERE product_id NOT IN (SELECT product_id FROM l)
UNION ALL
SELECT product_id, product_name, category, brand, price_inr, stock_qty, rating, description
FROM l WHERE change_type <> 'delete'
