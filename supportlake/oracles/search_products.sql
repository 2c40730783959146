WITH p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT product_id, description, product_name, price_inr, rating,
           row_number() OVER (PARTITION BY product_id ORDER BY description ASC NULLS LAST,
                              product_name ASC NULLS LAST, price_inr ASC NULLS LAST, rating ASC NULLS LAST) AS rn
    FROM shop_products) WHERE rn = 1),
p_tok AS (SELECT product_id, unnest(regexp_extract_all(lower(description), '[\p{L}\p{M}\p{Nd}]+')) AS tok FROM p),
q AS (SELECT query_id, query_text FROM search_queries WHERE target = 'products'),
q_tok AS (SELECT query_id, unnest(regexp_extract_all(lower(query_text), '[\p{L}\p{M}\p{Nd}]+')) AS tok FROM q),
p_h AS (SELECT product_id, ('0x' || substr(md5(tok), 1, 8))::BIGINT AS h FROM p_tok),
q_h AS (SELECT query_id, ('0x' || substr(md5(tok), 1, 8))::BIGINT AS h FROM q_tok),
p_v AS (SELECT product_id, h % 1024 AS slot, sum(CASE WHEN (h // 1024) % 2 = 0 THEN 1 ELSE -1 END) AS v
        FROM p_h GROUP BY ALL),
q_v AS (SELECT query_id, h % 1024 AS slot, sum(CASE WHEN (h // 1024) % 2 = 0 THEN 1 ELSE -1 END) AS v
        FROM q_h GROUP BY ALL),
p_n AS (SELECT product_id, sqrt(sum(v * v)) AS n FROM p_v GROUP BY ALL HAVING sum(v * v) > 0),
q_n AS (SELECT query_id, sqrt(sum(v * v)) AS n FROM q_v GROUP BY ALL HAVING sum(v * v) > 0),
dot AS (SELECT q_v.query_id, p_v.product_id, sum(q_v.v * p_v.v) AS d
        FROM q_v JOIN p_v ON q_v.slot = p_v.slot GROUP BY ALL),
s AS (SELECT q_n.query_id, p_n.product_id, round(coalesce(dot.d, 0) / (q_n.n * p_n.n), 6) AS score
      FROM q_n CROSS JOIN p_n
      LEFT JOIN dot ON dot.query_id = q_n.query_id AND dot.product_id = p_n.product_id),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, product_id) AS rank FROM s)
SELECT r.query_id, CAST(r.rank AS INTEGER) AS rank, r.product_id, p.product_name, p.price_inr, p.rating, r.score
FROM r JOIN p ON p.product_id = r.product_id WHERE r.rank <= 5
