WITH h AS (
  SELECT file_path, regexp_extract(file_path, '/(orders|customers|products)/', 1) AS kind,
         string_split(regexp_replace(regexp_replace(line, chr(13) || '$', ''), '^' || chr(65279), ''), ',') AS hd
  FROM landed_csv WHERE line_no = 1),
d AS (SELECT * FROM (VALUES
  ('orders', ['order_id', 'customer_email', 'product_id', 'product_name', 'quantity', 'unit_price_inr',
              'total_amount_inr', 'order_date', 'status', 'expected_delivery', 'tracking_number',
              'shipping_address_city', 'payment_method']),
  ('customers', ['customer_id', 'full_name', 'email', 'phone', 'loyalty_tier', 'city', 'signup_date',
                 'total_orders', 'lifetime_value_inr']),
  ('products', ['product_id', 'product_name', 'category', 'brand', 'price_inr', 'stock_qty', 'rating',
                'description'])) t(kind, decl))
SELECT h.file_path, h.kind,
       list_filter(d.decl, lambda c: NOT list_contains(h.hd, c)) AS missing_columns,
       list_filter(h.hd, lambda c: NOT list_contains(d.decl, c)) AS extra_columns,
       list_filter(list_filter(h.hd, lambda c: list_contains(d.decl, c)),
                   lambda x, i: list_position(list_filter(h.hd, lambda c: list_contains(d.decl, c)), x) = i)
         <> list_filter(d.decl, lambda c: list_contains(h.hd, c)) AS reordered
FROM h JOIN d ON d.kind = h.kind
