SELECT category, count(*) AS product_count,
       CAST(round(CAST(sum(price_inr) AS DECIMAL(38, 6)) / count(price_inr), 6) AS DECIMAL(16, 6)) AS avg_price_inr
FROM shop_products GROUP BY category
