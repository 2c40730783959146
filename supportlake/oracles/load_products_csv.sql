WITH products_lines AS (SELECT * FROM landed_csv WHERE regexp_extract(file_path, '/(orders|customers|products)/', 1) = 'products'),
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
SELECT product_id, product_name, category, brand, price_inr, stock_qty, rating, description, file_path, line_no FROM products_parsed WHERE len(reasons) = 0
