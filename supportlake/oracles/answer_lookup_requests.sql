WITH r AS (SELECT DISTINCT request_id, question, order_id, email, product_id, max_orders, as_of FROM lookup_requests),
o_s AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY product_name ASC NULLS LAST,
         total_amount_inr ASC NULLS LAST, status ASC NULLS LAST, expected_delivery ASC NULLS LAST,
         tracking_number ASC NULLS LAST, shipping_address_city ASC NULLS LAST) AS rn
  FROM shop_orders),
c_p AS (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY full_name ASC NULLS LAST, loyalty_tier ASC NULLS LAST,
         city ASC NULLS LAST, signup_date ASC NULLS LAST, total_orders ASC NULLS LAST,
         lifetime_value_inr ASC NULLS LAST) AS rn
  FROM shop_customers),
p_s AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_name ASC NULLS LAST,
         price_inr ASC NULLS LAST, stock_qty ASC NULLS LAST, rating ASC NULLS LAST) AS rn
  FROM shop_products),
o_r AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY product_id ASC NULLS LAST, status ASC NULLS LAST,
         expected_delivery ASC NULLS LAST) AS rn
  FROM shop_orders),
cat AS (SELECT product_id, min(category) AS category FROM shop_products GROUP BY product_id),
lines AS (SELECT customer_email, order_id, order_date,
                 order_id || ' (' || CAST(order_date AS VARCHAR) || '): ' || product_name || ' x'
                 || CAST(quantity AS VARCHAR) || ' - ' || status || ' - INR ' || CAST(total_amount_inr AS VARCHAR)
                   AS line
          FROM shop_orders),
ro AS (
  SELECT request_id, count(*) AS n_orders, coalesce(string_agg(line, ' || ' ORDER BY rk), '') AS lines FROM (
    SELECT r.request_id, l.line, greatest(coalesce(r.max_orders, 0), 0) AS n,
           row_number() OVER (PARTITION BY r.request_id ORDER BY l.order_date DESC NULLS LAST,
                              l.order_id DESC NULLS LAST, l.line ASC NULLS LAST) AS rk
    FROM r JOIN lines l ON l.customer_email = r.email WHERE r.question = 'recent_orders')
  WHERE rk <= n GROUP BY request_id),
ret AS (
  SELECT r.request_id, o.order_id IS NOT NULL AS found, o.status, o.expected_delivery, cat.category,
         CASE WHEN regexp_full_match(o.expected_delivery, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(o.expected_delivery, '%Y-%m-%d') AS DATE) END AS delivered,
         CASE WHEN cat.category IN ('Laptops', 'Tablets') THEN 15 ELSE 10 END AS win
  FROM r LEFT JOIN o_r o ON o.order_id = r.order_id AND o.rn = 1 LEFT JOIN cat ON cat.product_id = o.product_id
  WHERE r.question = 'return_eligibility')
SELECT r.request_id, r.question,
  CASE r.question
    WHEN 'order_status' THEN os.order_id IS NOT NULL
    WHEN 'customer_profile' THEN cp.email IS NOT NULL
    WHEN 'recent_orders' THEN coalesce(ro.n_orders, 0) > 0
    WHEN 'product_stock' THEN ps.product_id IS NOT NULL
    WHEN 'return_eligibility' THEN ret.found AND ret.status IS NOT NULL
    ELSE false END AS found,
  CASE r.question
    WHEN 'order_status' THEN CASE WHEN os.order_id IS NULL OR os.status IS NULL
         THEN 'No order found with ID: ' || r.order_id || '. Please verify the order ID and try again.'
         ELSE 'Order ' || r.order_id || ' | Product: ' || os.product_name || ' | Status: ' || os.status
              || ' | Expected delivery: ' || coalesce(os.expected_delivery, 'N/A')
              || ' | Tracking: ' || coalesce(os.tracking_number, 'Not yet assigned')
              || ' | Ship to: ' || coalesce(os.shipping_address_city, 'N/A')
              || ' | Amount: INR ' || CAST(os.total_amount_inr AS VARCHAR) END
    WHEN 'customer_profile' THEN CASE WHEN cp.email IS NULL OR cp.full_name IS NULL
         THEN 'No customer found with email: ' || r.email
         ELSE 'Customer: ' || cp.full_name || ' | Tier: ' || cp.loyalty_tier || ' | City: ' || cp.city
              || ' | Total orders: ' || CAST(cp.total_orders AS VARCHAR)
              || ' | Lifetime value: INR ' || CAST(cp.lifetime_value_inr AS VARCHAR)
              || ' | Member since: ' || CAST(cp.signup_date AS VARCHAR) END
    WHEN 'recent_orders' THEN CASE WHEN coalesce(ro.n_orders, 0) = 0 THEN 'No orders found for ' || r.email
         ELSE ro.lines END
    WHEN 'product_stock' THEN CASE
         WHEN ps.product_id IS NULL OR ps.product_name IS NULL THEN 'Product not found: ' || r.product_id
         WHEN ps.stock_qty IS NULL THEN NULL
         WHEN ps.stock_qty <= 0 THEN ps.product_name || ' is currently OUT OF STOCK. Price was INR '
              || CAST(ps.price_inr AS VARCHAR)
         WHEN ps.stock_qty < 10 THEN ps.product_name || ' is LOW IN STOCK - only ' || CAST(ps.stock_qty AS VARCHAR)
              || ' units left. Price: INR ' || CAST(ps.price_inr AS VARCHAR) || '. Rating: '
              || CAST(ps.rating AS VARCHAR) || '/5'
         ELSE ps.product_name || ' is IN STOCK (' || CAST(ps.stock_qty AS VARCHAR) || ' units available). Price: INR '
              || CAST(ps.price_inr AS VARCHAR) || '. Rating: ' || CAST(ps.rating AS VARCHAR) || '/5' END
    WHEN 'return_eligibility' THEN CASE
         WHEN NOT ret.found OR ret.status IS NULL THEN 'Order ' || r.order_id || ' not found.'
         WHEN ret.status <> 'Delivered' THEN 'Order ' || r.order_id || ' is currently ' || ret.status
              || '. Return window only starts after delivery.'
         WHEN ret.category IS NOT NULL AND ret.delivered IS NOT NULL
              AND CAST(r.as_of - ret.delivered AS INTEGER) <= ret.win
           THEN 'ELIGIBLE for return. ' || CAST(ret.win - CAST(r.as_of - ret.delivered AS INTEGER) AS VARCHAR)
              || CASE WHEN ret.win = 15 THEN ' days remaining in the 15-day premium electronics return window.'
                      ELSE ' days remaining in the standard 10-day return window.' END
         ELSE 'NOT ELIGIBLE for return. Order delivered on ' || ret.expected_delivery
              || '. Return window has expired.' END
    END AS message
FROM r
LEFT JOIN o_s os ON r.question = 'order_status' AND os.order_id = r.order_id AND os.rn = 1
LEFT JOIN c_p cp ON r.question = 'customer_profile' AND cp.email = r.email AND cp.rn = 1
LEFT JOIN ro ON ro.request_id = r.request_id
LEFT JOIN p_s ps ON r.question = 'product_stock' AND ps.product_id = r.product_id AND ps.rn = 1
LEFT JOIN ret ON ret.request_id = r.request_id
