WITH customers_lines AS (SELECT * FROM landed_csv WHERE regexp_extract(file_path, '/(orders|customers|products)/', 1) = 'customers'),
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
  FROM customers_vals)
SELECT customer_id, full_name, email, phone, loyalty_tier, city, signup_date, total_orders, lifetime_value_inr, file_path, line_no FROM customers_parsed WHERE len(reasons) = 0
