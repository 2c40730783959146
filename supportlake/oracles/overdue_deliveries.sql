WITH o AS (
  SELECT order_id,
         bool_or(coalesce(status IN ('Delivered', 'Cancelled'), false)) AS closed,
         bool_or(coalesce(status IN ('Processing', 'Shipped', 'In Transit'), false)) AS open,
         min(CASE WHEN regexp_full_match(expected_delivery, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(expected_delivery, '%Y-%m-%d') AS DATE) END) AS expected,
         min(customer_email) AS customer_email
  FROM shop_orders GROUP BY order_id)
SELECT order_id, customer_email, expected, CAST(DATE '2026-06-30' - expected AS INTEGER) AS days_overdue
FROM o WHERE NOT closed AND open AND expected < DATE '2026-06-30'
