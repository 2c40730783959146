WITH k AS (
  SELECT 'shop_customers' AS table_name, customer_id AS key_value, count(*) AS row_count,
         count(DISTINCT (customer_id, full_name, email, phone, loyalty_tier, city, signup_date, total_orders,
                         lifetime_value_inr)) AS distinct_rows
  FROM shop_customers GROUP BY customer_id
  UNION ALL
  SELECT 'shop_orders', order_id, count(*),
         count(DISTINCT (order_id, customer_email, product_id, product_name, quantity, unit_price_inr,
                         total_amount_inr, order_date, status, expected_delivery, tracking_number,
                         shipping_address_city, payment_method))
  FROM shop_orders GROUP BY order_id
  UNION ALL
  SELECT 'shop_products', product_id, count(*),
         count(DISTINCT (product_id, product_name, category, brand, price_inr, stock_qty, rating, description))
  FROM shop_products GROUP BY product_id
  UNION ALL
  SELECT 'kb_manifest', doc_id, count(*), count(DISTINCT (doc_id, doc_title, doc_type, path))
  FROM kb_manifest GROUP BY doc_id)
SELECT * FROM k WHERE row_count >= 2
