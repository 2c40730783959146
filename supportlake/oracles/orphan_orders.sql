SELECT * FROM (
  SELECT DISTINCT o.order_id, o.customer_email, o.product_id,
         NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.email = o.customer_email) AS missing_customer,
         (o.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = o.product_id))
           AS missing_product
  FROM shop_orders o)
WHERE missing_customer OR missing_product
