WITH v AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL)) = 0),
k AS (SELECT vec_id, e, sqrt(list_sum(list_transform(e, lambda x: x * x))) AS n FROM v),
kept AS (SELECT * FROM k WHERE n > 0),
m AS (SELECT count(*) AS m FROM kept),
s AS (
  SELECT a.vec_id, b.vec_id AS neighbor_id, round(list_dot_product(a.e, b.e) / (a.n * b.n), 6) AS score
  FROM kept a JOIN kept b ON a.vec_id <> b.vec_id),
r AS (SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY score DESC, neighbor_id) AS rank FROM s)
SELECT vec_id, CAST(rank AS INTEGER) AS rank, neighbor_id, score FROM r, m WHERE rank <= least(10, m.m - 1)
