SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN product_id IS NULL THEN 'null_product_id' END,
      CASE WHEN category IS NOT NULL
                AND category NOT IN ('Laptops', 'Tablets', 'Audio', 'Accessories', 'Monitors', 'Wearables')
           THEN 'bad_category' END,
      CASE WHEN price_inr IS NULL OR price_inr < 0 THEN 'bad_price' END,
      CASE WHEN rating IS NOT NULL AND (rating < 0 OR rating > 5 OR isnan(rating)) THEN 'bad_rating' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM shop_products)
WHERE len(reasons) > 0
