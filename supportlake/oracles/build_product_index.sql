WITH p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT product_id, description, product_name, price_inr, rating,
           row_number() OVER (PARTITION BY product_id ORDER BY description ASC NULLS LAST,
                              product_name ASC NULLS LAST, price_inr ASC NULLS LAST, rating ASC NULLS LAST) AS rn
    FROM shop_products) WHERE rn = 1),
tok AS (SELECT product_id, unnest(regexp_extract_all(lower(description), '[\p{L}\p{M}\p{Nd}]+')) AS t FROM p),
h AS (SELECT product_id, ('0x' || substr(md5(t), 1, 8))::BIGINT AS h FROM tok),
sv AS (SELECT product_id, CAST(h % 1024 AS INTEGER) AS slot,
              sum(CASE WHEN (h // 1024) % 2 = 0 THEN 1 ELSE -1 END) AS v FROM h GROUP BY ALL),
m AS (SELECT product_id, map_from_entries(list((slot, v))) AS mp, sqrt(sum(v * v)) AS n FROM sv GROUP BY product_id)
SELECT p.product_id, CASE WHEN p.description IS NOT NULL THEN sha256(p.description) END AS text_sha256,
       CAST(list_transform(range(1024), lambda i: coalesce(m.mp[CAST(i AS INTEGER)], 0)) AS FLOAT[]) AS vector,
       coalesce(m.n, 0.0) AS norm, p.product_name, p.price_inr, p.rating
FROM p LEFT JOIN m ON m.product_id = p.product_id
