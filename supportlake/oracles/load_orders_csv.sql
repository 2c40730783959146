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
  FROM orders_vals)
SELECT order_id, customer_email, product_id, product_name, quantity, unit_price_inr, total_amount_inr, order_date, status, expected_delivery, tracking_number, shipping_address_city, payment_method, file_path, line_no FROM orders_parsed WHERE len(reasons) = 0
