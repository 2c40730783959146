WITH c AS (SELECT DISTINCT * FROM product_changes),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY version DESC) AS rn,
             count(DISTINCT version) OVER (PARTITION BY product_id) AS versions FROM c)
SELECT product_id, change_type, version, committed_at, versions FROM r WHERE rn = 1
