WITH r AS (SELECT DISTINCT request_id, order_id FROM lookup_requests WHERE question = 'order_status'),
o AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY product_name ASC NULLS LAST,
         total_amount_inr ASC NULLS LAST, status ASC NULLS LAST, expected_delivery ASC NULLS LAST,
         tracking_number ASC NULLS LAST, shipping_address_city ASC NULLS LAST) AS rn
  FROM shop_orders)
SELECT r.request_id, r.order_id, o.order_id IS NOT NULL AS found, o.status, o.expected_delivery, o.tracking_number,
       o.total_amount_inr,
       CASE WHEN o.order_id IS NULL OR o.status IS NULL
            THEN 'No order found with ID: ' || r.order_id || '. Please verify the order ID and try again.'
            ELSE 'Order ' || r.order_id || ' | Product: ' || o.product_name || ' | Status: ' || o.status
                 || ' | Expected delivery: ' || coalesce(o.expected_delivery, 'N/A')
                 || ' | Tracking: ' || coalesce(o.tracking_number, 'Not yet assigned')
                 || ' | Ship to: ' || coalesce(o.shipping_address_city, 'N/A')
                 || ' | Amount: INR ' || CAST(o.total_amount_inr AS VARCHAR) END AS message
FROM r LEFT JOIN o ON o.order_id = r.order_id AND o.rn = 1
