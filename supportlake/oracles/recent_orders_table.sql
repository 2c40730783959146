WITH d AS (SELECT DISTINCT * FROM shop_orders),
r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_email ORDER BY order_date DESC NULLS LAST,
         order_id DESC NULLS LAST, status ASC NULLS LAST, customer_email ASC NULLS LAST, product_id ASC NULLS LAST,
         product_name ASC NULLS LAST, quantity ASC NULLS LAST, unit_price_inr ASC NULLS LAST,
         total_amount_inr ASC NULLS LAST, expected_delivery ASC NULLS LAST, tracking_number ASC NULLS LAST,
         shipping_address_city ASC NULLS LAST, payment_method ASC NULLS LAST) AS rank
  FROM d)
SELECT customer_email, CAST(rank AS INTEGER) AS rank, order_id, order_date, product_name, status, total_amount_inr
FROM r WHERE rank <= 5
