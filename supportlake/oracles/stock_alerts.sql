WITH p AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_name ASC NULLS LAST,
         price_inr ASC NULLS LAST, stock_qty ASC NULLS LAST, rating ASC NULLS LAST) AS rn
  FROM shop_products),
o AS (SELECT product_id, count(DISTINCT order_id) AS n FROM shop_orders WHERE status = 'Processing'
      GROUP BY product_id)
SELECT p.product_id, p.product_name, p.stock_qty,
       CASE WHEN p.stock_qty <= 0 THEN 'out_of_stock' ELSE 'low' END AS level,
       coalesce(o.n, 0) AS open_orders
FROM p LEFT JOIN o ON o.product_id = p.product_id
WHERE p.rn = 1 AND p.stock_qty IS NOT NULL AND p.stock_qty < 10
