WITH orders_lines AS (SELECT * FROM landed_csv WHERE regexp_extract(file_path, '/(orders|customers|products)/', 1) = 'orders'),
orders_head AS (
  SELECT file_path,
         string_split(regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', ''), ',') AS hd
  FROM orders_lines WHERE line_no = 1),
orders_data AS (
  SELECT d.file_path, d.line_no, d.raw, h.hd,
         list_transform(regexp_extract_all(',' || d.raw, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                       THEN nullif(replace(f[2:-2], '""', '"'), '') ELSE nullif(f, '') END) AS fs
  FROM (SELECT file_path, line_no, regexp_replace(line, '\r$', '') AS raw FROM orders_lines WHERE line_no > 1) d
  LEFT JOIN orders_head h USING (file_path)
  WHERE NOT regexp_full_match(d.raw, '\s*')),
orders_vals AS (
  SELECT file_path, line_no, raw, coalesce(len(fs) = len(hd), false) AS count_ok,
         CASE WHEN list_position(hd, 'order_id') > 0 THEN fs[list_position(hd, 'order_id')] END AS v_order_id,
         CASE WHEN list_position(hd, 'customer_email') > 0 THEN fs[list_position(hd, 'customer_email')] END AS v_customer_email,
         CASE WHEN list_position(hd, 'product_id') > 0 THEN fs[list_position(hd, 'product_id')] END AS v_product_id,
         CASE WHEN list_position(hd, 'product_name') > 0 THEN fs[list_position(hd, 'product_name')] END AS v_product_name,
         CASE WHEN list_position(hd, 'quantity') > 0 THEN fs[list_position(hd, 'quantity')] END AS v_quantity,
         CASE WHEN list_position(hd, 'unit_price_inr') > 0 THEN fs[list_position(hd, 'unit_price_inr')] END AS v_unit_price_inr,
         CASE WHEN list_position(hd, 'total_amount_inr') > 0 THEN fs[list_position(hd, 'total_amount_inr')] END AS v_total_amount_inr,
         CASE WHEN list_position(hd, 'order_date') > 0 THEN fs[list_position(hd, 'order_date')] END AS v_order_date,
         CASE WHEN list_position(hd, 'status') > 0 THEN fs[list_position(hd, 'status')] END AS v_status,
         CASE WHEN list_position(hd, 'expected_delivery') > 0 THEN fs[list_position(hd, 'expected_delivery')] END AS v_expected_delivery,
         CASE WHEN list_position(hd, 'tracking_number') > 0 THEN fs[list_position(hd, 'tracking_number')] END AS v_tracking_number,
         CASE WHEN list_position(hd, 'shipping_address_city') > 0 THEN fs[list_position(hd, 'shipping_address_city')] END AS v_shipping_address_city,
         CASE WHEN list_position(hd, 'payment_method') > 0 THEN fs[list_position(hd, 'payment_method')] END AS v_payment_method
  FROM orders_data),
orders_parsed AS (
  SELECT file_path, line_no, raw,
         v_order_id AS order_id,
         v_customer_email AS customer_email,
         v_product_id AS product_id,
         v_product_name AS product_name,
         CASE WHEN regexp_full_match(v_quantity, '[+-]?[0-9]+') THEN TRY_CAST(v_quantity AS INTEGER) END AS quantity,
         CASE WHEN regexp_full_match(v_unit_price_inr, '[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(v_unit_price_inr AS DECIMAL(12,2)) END AS unit_price_inr,
         CASE WHEN regexp_full_match(v_total_amount_inr, '[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(v_total_amount_inr AS DECIMAL(12,2)) END AS total_amount_inr,
         CASE WHEN regexp_full_match(v_order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v_order_date, '%Y-%m-%d') AS DATE) END AS order_date,
         v_status AS status,
         v_expected_delivery AS expected_delivery,
         v_tracking_number AS tracking_number,
         v_shipping_address_city AS shipping_address_city,
         v_payment_method AS payment_method,
         CASE WHEN NOT count_ok THEN ['field_count']
              ELSE list_sort(list_distinct(list_filter([
           CASE WHEN v_order_id IS NULL THEN 'null_key' END,
           CASE WHEN v_customer_email IS NULL THEN 'null_key' END,
           CASE WHEN v_quantity IS NOT NULL AND (CASE WHEN regexp_full_match(v_quantity, '[+-]?[0-9]+') THEN TRY_CAST(v_quantity AS INTEGER) END) IS NULL THEN 'bad_int' END,
           CASE WHEN v_unit_price_inr IS NOT NULL AND (CASE WHEN regexp_full_match(v_unit_price_inr, '[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(v_unit_price_inr AS DECIMAL(12,2)) END) IS NULL THEN 'bad_decimal' END,
           CASE WHEN v_total_amount_inr IS NOT NULL AND (CASE WHEN regexp_full_match(v_total_amount_inr, '[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(v_total_amount_inr AS DECIMAL(12,2)) END) IS NULL THEN 'bad_decimal' END,
           CASE WHEN v_order_date IS NOT NULL AND (CASE WHEN regexp_full_match(v_order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v_order_date, '%Y-%m-%d') AS DATE) END) IS NULL THEN 'bad_date' END], lambda x: x IS NOT NULL))) END AS reasons
  FROM orders_vals),
customers_lines AS (SELECT * FROM landed_csv WHERE regexp_extract(file_path, '/(orders|customers|products)/', 1) = 'customers'),
customers_head AS (
  SELECT file_path,
         string_split(regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', ''), ',') AS hd
  FROM customers_lines WHERE line_no = 1),
customers_data AS (
  SELECT d.file_path, d.line_no, d.raw, h.hd,
         list_transform(regexp_extract_all(',' || d.raw, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                       THEN nullif(replace(f[2:-2], '""', '"'), '') ELSE nullif(f, '') END) AS fs
  FROM (SELECT file_path, line_no, regexp_replace(line, '\r$', '') AS raw FROM customers_lines WHERE line_no > 1) d
  LEFT JOIN customers_head h USING (file_path)
  WHERE NOT regexp_full_match(d.raw, '\s*')),
customers_vals AS (
  SELECT file_path, line_no, raw, coalesce(len(fs) = len(hd), false) AS count_ok,
         CASE WHEN list_position(hd, 'customer_id') > 0 THEN fs[list_position(hd, 'customer_id')] END AS v_customer_id,
         CASE WHEN list_position(hd, 'full_name') > 0 THEN fs[list_position(hd, 'full_name')] END AS v_full_name,
         CASE WHEN list_position(hd, 'email') > 0 THEN fs[list_position(hd, 'email')] END AS v_email,
         CASE WHEN list_position(hd, 'phone') > 0 THEN fs[list_position(hd, 'phone')] END AS v_phone,
         CASE WHEN list_position(hd, 'loyalty_tier') > 0 THEN fs[list_position(hd, 'loyalty_tier')] END AS v_loyalty_tier,
         CASE WHEN list_position(hd, 'city') > 0 THEN fs[list_position(hd, 'city')] END AS v_city,
         CASE WHEN list_position(hd, 'signup_date') > 0 THEN fs[list_position(hd, 'signup_date')] END AS v_signup_date,
         CASE WHEN list_position(hd, 'total_orders') > 0 THEN fs[list_position(hd, 'total_orders')] END AS v_total_orders,
         CASE WHEN list_position(hd, 'lifetime_value_inr') > 0 THEN fs[list_position(hd, 'lifetime_value_inr')] END AS v_lifetime_value_inr
  FROM customers_data),
customers_parsed AS (
  SELECT file_path, line_no, raw,
         v_customer_id AS customer_id,
         v_full_name AS full_name,
         v_email AS email,
         v_phone AS phone,
         v_loyalty_tier AS loyalty_tier,
         v_city AS city,
         CASE WHEN regexp_full_match(v_signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v_signup_date, '%Y-%m-%d') AS DATE) END AS signup_date,
         CASE WHEN regexp_full_match(v_total_orders, '[+-]?[0-9]+') THEN TRY_CAST(v_total_orders AS INTEGER) END AS total_orders,
         CASE WHEN regexp_full_match(v_lifetime_value_inr, '[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(v_lifetime_value_inr AS DECIMAL(12,2)) END AS lifetime_value_inr,
         CASE WHEN NOT count_ok THEN ['field_count']
              ELSE list_sort(list_distinct(list_filter([
           CASE WHEN v_customer_id IS NULL THEN 'null_key' END,
           CASE WHEN v_email IS NULL THEN 'null_key' END,
           CASE WHEN v_signup_date IS NOT NULL AND (CASE WHEN regexp_full_match(v_signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v_signup_date, '%Y-%m-%d') AS DATE) END) IS NULL THEN 'bad_date' END,
           CASE WHEN v_total_orders IS NOT NULL AND (CASE WHEN regexp_full_match(v_total_orders, '[+-]?[0-9]+') THEN TRY_CAST(v_total_orders AS INTEGER) END) IS NULL THEN 'bad_int' END,
           CASE WHEN v_lifetime_value_inr IS NOT NULL AND (CASE WHEN regexp_full_match(v_lifetime_value_inr, '[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(v_lifetime_value_inr AS DECIMAL(12,2)) END) IS NULL THEN 'bad_decimal' END], lambda x: x IS NOT NULL))) END AS reasons
  FROM customers_vals),
products_lines AS (SELECT * FROM landed_csv WHERE regexp_extract(file_path, '/(orders|customers|products)/', 1) = 'products'),
products_head AS (
  SELECT file_path,
         string_split(regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', ''), ',') AS hd
  FROM products_lines WHERE line_no = 1),
products_data AS (
  SELECT d.file_path, d.line_no, d.raw, h.hd,
         list_transform(regexp_extract_all(',' || d.raw, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                       THEN nullif(replace(f[2:-2], '""', '"'), '') ELSE nullif(f, '') END) AS fs
  FROM (SELECT file_path, line_no, regexp_replace(line, '\r$', '') AS raw FROM products_lines WHERE line_no > 1) d
  LEFT JOIN products_head h USING (file_path)
  WHERE NOT regexp_full_match(d.raw, '\s*')),
products_vals AS (
  SELECT file_path, line_no, raw, coalesce(len(fs) = len(hd), false) AS count_ok,
         CASE WHEN list_position(hd, 'product_id') > 0 THEN fs[list_position(hd, 'product_id')] END AS v_product_id,
         CASE WHEN list_position(hd, 'product_name') > 0 THEN fs[list_position(hd, 'product_name')] END AS v_product_name,
         CASE WHEN list_position(hd, 'category') > 0 THEN fs[list_position(hd, 'category')] END AS v_category,
         CASE WHEN list_position(hd, 'brand') > 0 THEN fs[list_position(hd, 'brand')] END AS v_brand,
         CASE WHEN list_position(hd, 'price_inr') > 0 THEN fs[list_position(hd, 'price_inr')] END AS v_price_inr,
         CASE WHEN list_position(hd, 'stock_qty') > 0 THEN fs[list_position(hd, 'stock_qty')] END AS v_stock_qty,
         CASE WHEN list_position(hd, 'rating') > 0 THEN fs[list_position(hd, 'rating')] END AS v_rating,
         CASE WHEN list_position(hd, 'description') > 0 THEN fs[list_position(hd, 'description')] END AS v_description
  FROM products_data),
products_parsed AS (
  SELECT file_path, line_no, raw,
         v_product_id AS product_id,
         v_product_name AS product_name,
         v_category AS category,
         v_brand AS brand,
         CASE WHEN regexp_full_match(v_price_inr, '[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(v_price_inr AS DECIMAL(12,2)) END AS price_inr,
         CASE WHEN regexp_full_match(v_stock_qty, '[+-]?[0-9]+') THEN TRY_CAST(v_stock_qty AS INTEGER) END AS stock_qty,
         CASE WHEN regexp_full_match(v_rating, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(v_rating AS DOUBLE) END AS rating,
         v_description AS description,
         CASE WHEN NOT count_ok THEN ['field_count']
              ELSE list_sort(list_distinct(list_filter([
           CASE WHEN v_product_id IS NULL THEN 'null_key' END,
           CASE WHEN v_price_inr IS NOT NULL AND (CASE WHEN regexp_full_match(v_price_inr, '[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(v_price_inr AS DECIMAL(12,2)) END) IS NULL THEN 'bad_decimal' END,
           CASE WHEN v_stock_qty IS NOT NULL AND (CASE WHEN regexp_full_match(v_stock_qty, '[+-]?[0-9]+') THEN TRY_CAST(v_stock_qty AS INTEGER) END) IS NULL THEN 'bad_int' END,
           CASE WHEN v_rating IS NOT NULL AND (CASE WHEN regexp_full_match(v_rating, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(v_rating AS DOUBLE) END) IS NULL THEN 'bad_double' END], lambda x: x IS NOT NULL))) END AS reasons
  FROM products_vals)
SELECT file_path, line_no, 'orders' AS kind, reasons, raw FROM orders_parsed WHERE len(reasons) > 0
UNION ALL
SELECT file_path, line_no, 'customers' AS kind, reasons, raw FROM customers_parsed WHERE len(reasons) > 0
UNION ALL
SELECT file_path, line_no, 'products' AS kind, reasons, raw FROM products_parsed WHERE len(reasons) > 0
