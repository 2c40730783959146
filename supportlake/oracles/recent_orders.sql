WITH r AS (SELECT DISTINCT request_id, email, max_orders FROM lookup_requests WHERE question = 'recent_orders'),
n AS (SELECT request_id, email, greatest(coalesce(max_orders, 0), 0) AS n FROM r),
o AS (SELECT customer_email, order_id, order_date,
             order_id || ' (' || CAST(order_date AS VARCHAR) || '): ' || product_name || ' x'
             || CAST(quantity AS VARCHAR) || ' - ' || status || ' - INR ' || CAST(total_amount_inr AS VARCHAR) AS line
      FROM shop_orders),
k AS (SELECT n.request_id, o.line,
             row_number() OVER (PARTITION BY n.request_id ORDER BY o.order_date DESC NULLS LAST,
                                o.order_id DESC NULLS LAST, o.line ASC NULLS LAST) AS rk, n.n
      FROM n JOIN o ON o.customer_email = n.email),
a AS (SELECT request_id, CAST(count(*) AS INTEGER) AS n_orders,
             coalesce(string_agg(line, ' || ' ORDER BY rk), '') AS lines
      FROM k WHERE rk <= n GROUP BY request_id)
SELECT n.request_id, n.email, coalesce(a.n_orders, 0) AS n_orders,
       CASE WHEN coalesce(a.n_orders, 0) = 0 THEN 'No orders found for ' || n.email ELSE a.lines END AS message
FROM n LEFT JOIN a ON a.request_id = n.request_id
