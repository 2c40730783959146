WITH start AS (
  SELECT * EXCLUDE n FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_name NULLS LAST, category NULLS LAST, brand NULLS LAST,
        price_inr NULLS LAST, stock_qty NULLS LAST, rating NULLS LAST, description NULLS LAST) AS n
    FROM shop_products) WHERE n = 1),
o AS (SELECT DISTINCT order_id, product_id, order_date FROM shop_orders),
c AS (SELECT DISTINCT product_id, version, committed_at, change_type, product_name, category, price_inr FROM product_changes),
latest AS (
  SELECT o.order_id, o.product_id, o.order_date, max(c.version) AS version
  FROM o LEFT JOIN c ON c.product_id = o.product_id AND c.committed_at < CAST(o.order_date + 1 AS TIMESTAMP)
  GROUP BY ALL)
SELECT l.order_id, l.product_id, l.order_date,
  CASE WHEN l.order_date IS NULL OR l.product_id IS NULL THEN 'unknown' WHEN c.change_type = 'delete' THEN 'deleted'
    WHEN c.version IS NOT NULL OR s.product_id IS NOT NULL THEN 'listed' ELSE 'unknown' END AS state,
  l.version,
  CASE WHEN l.order_date IS NULL OR c.change_type = 'delete' THEN NULL WHEN c.version IS NOT NULL THEN c.product_name ELSE s.product_name END AS product_name,
  CASE WHEN l.order_date IS NULL OR c.change_type = 'delete' THEN NULL WHEN c.version IS NOT NULL THEN c.category ELSE s.category END AS category,
  CASE WHEN l.order_date IS NULL OR c.change_type = 'delete' THEN NULL WHEN c.version IS NOT NULL THEN c.price_inr ELSE s.price_inr END AS price_inr
FROM latest l LEFT JOIN c ON c.product_id = l.product_id AND c.version = l.version LEFT JOIN start s ON s.product_id = l.product_id
