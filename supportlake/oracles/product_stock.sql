WITH r AS (SELECT DISTINCT request_id, product_id FROM lookup_requests WHERE question = 'product_stock'),
p AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_name ASC NULLS LAST,
         price_inr ASC NULLS LAST, stock_qty ASC NULLS LAST, rating ASC NULLS LAST) AS rn
  FROM shop_products),
j AS (SELECT r.request_id, r.product_id, p.product_id IS NOT NULL AS found, p.product_name AS name, p.stock_qty,
             p.price_inr, p.rating
      FROM r LEFT JOIN p ON p.product_id = r.product_id AND p.rn = 1)
SELECT request_id, product_id, found,
       CASE WHEN NOT found OR name IS NULL THEN 'not_found' WHEN stock_qty IS NULL THEN 'unknown'
            WHEN stock_qty <= 0 THEN 'out_of_stock' WHEN stock_qty < 10 THEN 'low' ELSE 'in_stock' END AS stock_level,
       stock_qty,
       CASE WHEN NOT found OR name IS NULL THEN 'Product not found: ' || product_id
            WHEN stock_qty IS NULL THEN NULL
            WHEN stock_qty <= 0 THEN name || ' is currently OUT OF STOCK. Price was INR ' || CAST(price_inr AS VARCHAR)
            WHEN stock_qty < 10 THEN name || ' is LOW IN STOCK - only ' || CAST(stock_qty AS VARCHAR)
                 || ' units left. Price: INR ' || CAST(price_inr AS VARCHAR) || '. Rating: '
                 || CAST(rating AS VARCHAR) || '/5'
            ELSE name || ' is IN STOCK (' || CAST(stock_qty AS VARCHAR) || ' units available). Price: INR '
                 || CAST(price_inr AS VARCHAR) || '. Rating: ' || CAST(rating AS VARCHAR) || '/5' END AS message
FROM j
